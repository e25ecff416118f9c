WITH notices AS MATERIALIZED @creation_notices
SELECT upload.event_id, upload.object_key, upload.event_time AS noticed_at,
    silver.event_time AS silver_at, gold.event_time AS gold_at,
    (epoch_us(gold.event_time) - epoch_us(upload.event_time)) // 1000000 AS latency_seconds
FROM (FROM notices WHERE starts_with(object_key, 'raw/')) AS upload
ASOF LEFT JOIN (FROM notices WHERE object_key = 'silver/_SUCCESS') AS silver
    ON upload.event_time < silver.event_time
ASOF LEFT JOIN (FROM notices WHERE starts_with(object_key, 'gold/_SUCCESS')) AS gold
    ON silver.event_time < gold.event_time
