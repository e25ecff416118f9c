WITH bad AS MATERIALIZED (SELECT drop_id FROM @drop_quality_gate WHERE NOT accepted),
affected AS MATERIALIZED (SELECT show_id FROM @current_versions WHERE drop_id IN (FROM bad)),
sound AS MATERIALIZED (SELECT * FROM raw_titles WHERE drop_id NOT IN (FROM bad))
SELECT * EXCLUDE (action),
    CASE WHEN show_id NOT IN (FROM affected) THEN 'untouched'
        WHEN action = 'kept' THEN 'restored' ELSE 'other_delivery' END AS outcome
FROM (WITH raw_titles AS (FROM sound) SELECT * FROM @merged_silver)
