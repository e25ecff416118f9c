WITH arrivals AS MATERIALIZED (
    SELECT object_key, file_id, body IS NOT NULL AS is_present,
        1 + (uploaded_at >= TIMESTAMPTZ '2025-11-15 00:00:00+00')::BIGINT AS arrival
    FROM landing_files
    QUALIFY row_number() OVER (
        PARTITION BY object_key, arrival ORDER BY uploaded_at DESC, file_id DESC) = 1
), records AS MATERIALIZED @file_records,
raw_titles AS @record_titles,
parsed AS (SELECT file_id, count(fields) AS good, count(*) AS total FROM records GROUP BY ALL),
judged AS (
    SELECT file_id, count(*) FILTER (is_valid) AS passed, count(validation_error) AS failed
    FROM @judged_titles GROUP BY ALL
)
SELECT object_key, if(is_present, 'present', 'deleted') AS state, file_id, arrival,
    CASE WHEN lag(is_present) OVER by_arrival THEN arrival END AS replaced_in,
    coalesce(good, 0) AS raw_rows, coalesce(total - good, 0) AS malformed_records,
    coalesce(passed, 0) AS silver_rows, coalesce(failed, 0) AS quarantine_rows,
    0::BIGINT AS stale_rows, coalesce(good - passed - failed, 0) AS unplaced_rows
FROM arrivals LEFT JOIN parsed USING (file_id) LEFT JOIN judged USING (file_id)
WINDOW by_arrival AS (PARTITION BY object_key ORDER BY arrival)
QUALIFY lead(arrival) OVER by_arrival IS NULL
