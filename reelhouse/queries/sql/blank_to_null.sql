SELECT drop_id, line_no, director, CASE WHEN trim(director, ' ') != '' THEN director END AS present
FROM raw_titles
