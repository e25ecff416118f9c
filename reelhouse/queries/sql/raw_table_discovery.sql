WITH cells AS (
    SELECT file_id, unnest(map_keys(fields)) AS column_name,
        nullif(unnest(map_values(fields)), '') AS value FROM @current_records
    UNION ALL
    SELECT file_id, unnest(names), NULL FROM @csv_headers
    WHERE file_id IN (SELECT file_id FROM @current_files)
)
SELECT column_name,
    CASE WHEN count(value) = 0 THEN 'string'
        WHEN count(value) = count(*)
            FILTER (regexp_full_match(value, '-?\d+') AND try_cast(value AS BIGINT) IS NOT NULL)
            THEN 'bigint'
        WHEN count(value) = count(*) FILTER (regexp_full_match(value, '-?\d+(\.\d+)?'))
            THEN 'double'
        ELSE 'string' END AS data_type,
    count(DISTINCT file_id) AS files, count(value) AS filled_values
FROM cells GROUP BY column_name
