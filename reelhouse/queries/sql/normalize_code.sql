SELECT drop_id, line_no, rating, upper(replace(@normalized(rating), 'ß', 'SS')) AS normalized
FROM raw_titles
