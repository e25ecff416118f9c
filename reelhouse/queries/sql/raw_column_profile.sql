WITH counts AS (SELECT column_name, value, count(*) AS n FROM @raw_cells GROUP BY ALL)
SELECT column_name, coalesce(sum(n) FILTER (value IS NULL), 0)::BIGINT AS null_rows,
    coalesce(sum(n) FILTER (regexp_full_match(value, '[ \t-\r]*')), 0)::BIGINT AS blank_rows,
    count(value) AS distinct_values, max(length(value))::INT AS max_length,
    first(value ORDER BY n DESC, value) FILTER (value IS NOT NULL) AS top_value,
    coalesce(max(n) FILTER (value IS NOT NULL), 0) AS top_rows
FROM counts GROUP BY column_name
