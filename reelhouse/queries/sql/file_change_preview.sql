WITH entries AS MATERIALIZED (
    SELECT *, uploaded_at >= TIMESTAMPTZ '2025-11-15 00:00:00+00' AS is_pending FROM landing_files
    QUALIFY row_number() OVER (
        PARTITION BY object_key, is_pending ORDER BY uploaded_at DESC, file_id DESC) = 1
), taken_in AS (FROM entries WHERE NOT is_pending),
records AS MATERIALIZED @file_records,
raw_titles AS @record_titles,
judged AS MATERIALIZED (
    SELECT file_id, count(*) FILTER (is_valid) AS passed, count(validation_error) AS failed
    FROM @judged_titles GROUP BY ALL
), malformed AS (SELECT file_id, count(*) AS n FROM records WHERE fields IS NULL GROUP BY ALL),
named AS MATERIALIZED (
    SELECT file_id, unnest(map_keys(fields)) AS name FROM records
    UNION SELECT file_id, unnest(names) FROM @csv_headers
), unregistered AS (
    SELECT file_id, count(*) AS n FROM named
    WHERE name NOT IN (SELECT name FROM named SEMI JOIN taken_in USING (file_id)) GROUP BY ALL
)
SELECT pending.object_key, @kind_of_change(pending.body, taken_in.body) AS change,
    coalesce(leaving.passed, 0) AS silver_removed, coalesce(coming.passed, 0) AS silver_added,
    coalesce(leaving.failed, 0) AS quarantine_removed,
    coalesce(coming.failed, 0) AS quarantine_added,
    coalesce(malformed.n, 0) AS malformed_records, coalesce(unregistered.n, 0) AS new_columns
FROM entries AS pending LEFT JOIN taken_in USING (object_key)
    LEFT JOIN judged AS leaving ON leaving.file_id = taken_in.file_id
    LEFT JOIN judged AS coming ON coming.file_id = pending.file_id
    LEFT JOIN malformed ON malformed.file_id = pending.file_id
    LEFT JOIN unregistered ON unregistered.file_id = pending.file_id
WHERE pending.is_pending
