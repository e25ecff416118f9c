WITH movies AS (
    SELECT show_id, coalesce(genres[1], 'UNKNOWN') AS genre, duration_minutes FROM @listed_titles
    WHERE type = 'MOVIE' AND duration_minutes IS NOT NULL
), quartiles AS (
    SELECT genre, list_sort(list(duration_minutes))[(count(*) + 3) // 4] AS q1,
        list_sort(list(duration_minutes))[(3 * count(*) + 3) // 4] AS q3
    FROM movies GROUP BY genre HAVING count(*) >= 20
)
SELECT DISTINCT * FROM movies JOIN quartiles USING (genre)
WHERE duration_minutes < q1 - 3 * (q3::BIGINT - q1) OR duration_minutes > q3 + 3 * (q3::BIGINT - q1)
