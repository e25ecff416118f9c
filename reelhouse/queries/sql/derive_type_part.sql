WITH given AS (SELECT *, type AS given FROM raw_titles), raw_titles AS (FROM given)
SELECT drop_id, line_no, given AS type, titles.type_part AS type_part
FROM @converted_titles AS titles
