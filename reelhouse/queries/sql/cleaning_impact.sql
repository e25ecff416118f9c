WITH cells AS (
    SELECT
        *,
        @normalized(value) AS tidied,
        CASE WHEN column_name IN ('type', 'rating') THEN upper(tidied) ELSE tidied END AS cleaned
    FROM @raw_cells
    WHERE column_name NOT IN ('date_added', 'release_year', 'duration')
)
SELECT
    provider,
    column_name,
    count(*) FILTER (value IS NULL) AS null_rows,
    count(*) FILTER (cleaned = '') AS emptied_rows,
    count(*) FILTER (cleaned != '' AND cleaned != value) AS rewritten_rows,
    count(*) FILTER (cleaned != '' AND cleaned = value) AS unchanged_rows
FROM cells
GROUP BY provider, column_name
