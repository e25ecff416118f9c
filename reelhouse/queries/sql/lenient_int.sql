WITH given AS (SELECT *, release_year AS given FROM raw_titles), raw_titles AS (FROM given)
SELECT drop_id, line_no, given AS release_year, titles.release_year AS parsed
FROM @converted_titles AS titles
