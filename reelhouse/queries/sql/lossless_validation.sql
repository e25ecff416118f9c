SELECT drop_id, line_no, show_id, is_valid, lossless_error AS validation_error FROM @judged_titles
