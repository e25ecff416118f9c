WITH RECURSIVE holdings AS MATERIALIZED (SELECT DISTINCT show_id, unnest(genres) AS genre
    FROM @listed_titles),
total AS (SELECT count(DISTINCT show_id) AS n FROM holdings),
shares AS MATERIALIZED (SELECT *,
    count(*) OVER (PARTITION BY genre) / (SELECT n FROM total) AS share FROM holdings),
subsets(show_id, genres, last, set_size, chance) AS (
    SELECT show_id, genre, genre, 1, share FROM shares
    UNION ALL
    SELECT show_id, genres || ', ' || genre, genre, set_size + 1, chance * share FROM subsets
    JOIN shares USING (show_id) WHERE genre > last
)
SELECT genres, set_size, count(*) AS titles, count(*) / (SELECT n FROM total) / min(chance) AS lift
FROM subsets WHERE set_size > 1 GROUP BY genres, set_size
HAVING count(*) >= 2 AND count(*) * 2000 >= (SELECT n FROM total)
