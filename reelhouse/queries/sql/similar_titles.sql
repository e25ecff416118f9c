WITH people AS (
    SELECT *, count(*) OVER (PARTITION BY show_id) AS size
    FROM (SELECT DISTINCT show_id, person FROM @title_credits)
), pairs AS (
    SELECT a.show_id, b.show_id AS similar_show_id, count(*) AS shared_people,
        count(*) / (a.size + b.size - count(*)) AS similarity
    FROM people AS a JOIN people AS b USING (person) WHERE a.show_id != b.show_id
    GROUP BY a.show_id, b.show_id, a.size, b.size HAVING count(*) >= 2
)
SELECT *,
    (row_number()
    OVER (PARTITION BY show_id ORDER BY similarity DESC, similar_show_id))::INT AS place FROM pairs
    QUALIFY place <= 5
