SELECT DISTINCT provider, drop_id, line_no, show_id, type, title, director, "cast", country,
    date_added, release_year, rating, duration, listed_in, description, validation_error
FROM (
    SELECT provider, drop_id, line_no,
        nullif(COLUMNS(* EXCLUDE (provider, drop_id, line_no, updated_at, arrived_at)), '')
    FROM raw_titles
)
JOIN (SELECT drop_id, line_no, validation_error FROM @lossless_validation WHERE NOT is_valid)
USING (drop_id, line_no)
