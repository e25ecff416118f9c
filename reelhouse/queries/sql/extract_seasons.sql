SELECT drop_id, line_no, duration, seasons FROM @converted_titles
