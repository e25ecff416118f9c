SELECT * FROM raw_titles
