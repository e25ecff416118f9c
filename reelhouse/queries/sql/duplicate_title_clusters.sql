WITH RECURSIVE links AS MATERIALIZED (
    SELECT a.show_id AS source, b.show_id AS target FROM silver_titles AS a JOIN silver_titles AS b
        ON a.type = b.type AND a.release_year = b.release_year AND lower(a.title) = lower(b.title)
    UNION
    SELECT a.show_id, b.show_id FROM silver_titles AS a
    JOIN silver_titles AS b USING (director, description)
    WHERE director != 'UNKNOWN' AND description != 'UNKNOWN'
), reach(show_id, reached) AS (
    SELECT show_id, show_id FROM silver_titles
    UNION SELECT show_id, target FROM reach JOIN links ON reached = source
)
SELECT show_id, min(reached) AS cluster_id, count(*) AS cluster_size FROM reach GROUP BY show_id
