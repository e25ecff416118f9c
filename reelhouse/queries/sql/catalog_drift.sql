WITH sides AS (
    SELECT type, rating, audience_group, release_year::VARCHAR AS release_year, true AS is_stored
    FROM silver_titles
    UNION ALL SELECT type, rating, audience_group, release_year::VARCHAR, false FROM @build_silver
), shares AS (
    SELECT dimension, coalesce(trim(value, ' '), 'UNKNOWN') AS dimension_value,
        count(*) FILTER (is_stored) / (SELECT greatest(count(*), 1) FROM sides
            WHERE is_stored) AS stored_share,
        count(*) FILTER (NOT is_stored) / (SELECT greatest(count(*), 1) FROM sides
            WHERE NOT is_stored) AS incoming_share
    FROM sides
    UNPIVOT INCLUDE NULLS (value FOR dimension IN (type, rating, audience_group, release_year))
    GROUP BY dimension, dimension_value
)
SELECT *, sum(abs(stored_share - incoming_share)) OVER (PARTITION BY dimension) / 2 AS distance
FROM shares
