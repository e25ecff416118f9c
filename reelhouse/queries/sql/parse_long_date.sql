WITH given AS (SELECT *, date_added AS given FROM raw_titles), raw_titles AS (FROM given)
SELECT drop_id, line_no, given AS date_added, titles.date_added AS parsed
FROM @converted_titles AS titles
