SELECT drop_id, line_no, description, @normalized(description) AS normalized FROM raw_titles
