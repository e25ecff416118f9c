SELECT drop_id, line_no, duration, duration_minutes FROM @converted_titles
