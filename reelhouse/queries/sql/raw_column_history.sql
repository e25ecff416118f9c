WITH uploads AS MATERIALIZED @monthly_uploads, found AS MATERIALIZED (
    FROM @columns_at_arrival(1)
    UNION ALL FROM @columns_at_arrival(2)
    UNION ALL FROM @columns_at_arrival(3)
), registered AS (
    SELECT column_name, unnest(range(min(arrival), 4)) AS arrival FROM found GROUP BY column_name
), states AS (
    SELECT column_name, arrival, found_type IS NOT NULL AS is_active,
        lag(found_type IS NOT NULL) OVER by_arrival AS was_active,
        last_value(found_type IGNORE NULLS) OVER by_arrival AS data_type,
        lag(found_type IGNORE NULLS) OVER by_arrival AS previous_type
    FROM registered LEFT JOIN found USING (column_name, arrival)
    WINDOW by_arrival AS (PARTITION BY column_name ORDER BY arrival)
)
SELECT column_name, arrival,
    CASE WHEN was_active IS NULL THEN 'added' WHEN NOT is_active THEN 'deprecated'
        WHEN NOT was_active THEN 'revived'
        WHEN previous_type = 'bigint' OR data_type = 'string' THEN 'widened'
        ELSE 'narrowed' END AS change,
    data_type, previous_type
FROM states WHERE was_active IS DISTINCT FROM is_active OR previous_type != data_type
