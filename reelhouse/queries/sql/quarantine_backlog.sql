WITH judged AS MATERIALIZED @judged_titles, valid AS (
    SELECT show_id, arrived_at AS settled_at, min(drop_id) AS settled_drop_id
    FROM judged WHERE is_valid GROUP BY ALL
), rejects AS (
    SELECT DISTINCT drop_id, line_no, show_id, provider, arrived_at, validation_error
    FROM judged WHERE validation_error IS NOT NULL
)
SELECT rejects.*, settled_at, settled_drop_id,
    CASE WHEN settled_at IS NOT NULL THEN 'settled'
        WHEN rejects.show_id IN (SELECT show_id FROM valid UNION SELECT show_id FROM silver_titles)
        THEN 'outdated' ELSE 'absent' END AS status,
    (epoch_us(coalesce(settled_at, (SELECT max(arrived_at) FROM judged))) - epoch_us(arrived_at))
        // 1000000 AS wait_seconds
FROM rejects ASOF LEFT JOIN valid ON rejects.show_id = valid.show_id AND arrived_at < settled_at
