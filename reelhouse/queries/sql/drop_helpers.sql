SELECT * EXCLUDE (date_added_raw, duration_raw) FROM @converted_titles
