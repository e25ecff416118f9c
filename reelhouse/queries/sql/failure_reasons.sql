SELECT drop_id, line_no, is_valid, validation_error FROM @judged_titles
