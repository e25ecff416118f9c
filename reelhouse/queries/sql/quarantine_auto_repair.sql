WITH slipped AS MATERIALIZED (
    SELECT DISTINCT drop_id, line_no, rating AS slipped, validation_error AS error_before
    FROM @quarantine_rows
    WHERE duration_raw IS NULL AND regexp_full_match(rating, '\d+ ?(MIN|SEASON|SEASONS)')
), repaired AS (
    SELECT * REPLACE (slipped AS duration, 'UNKNOWN' AS rating) FROM raw_titles
    JOIN slipped USING (drop_id, line_no)
), raw_titles AS (FROM repaired)
SELECT drop_id, line_no, show_id, duration, duration_minutes, seasons, error_before,
    lossless_error AS error_after, is_valid AS released
FROM @judged_titles
