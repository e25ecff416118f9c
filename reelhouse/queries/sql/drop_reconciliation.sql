SELECT drop_id, count(*) AS raw_rows, count(*) FILTER (is_valid) AS silver_rows,
    count(validation_error) AS quarantine_rows,
    count(*) FILTER (NOT is_valid AND validation_error IS NULL) AS lost_rows,
    count(*) - count(DISTINCT line_no) AS redelivered_rows
FROM @judged_titles GROUP BY drop_id
