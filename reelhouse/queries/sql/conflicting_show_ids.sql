SELECT show_id, count(DISTINCT (type, release_year, lower(title))) AS works, count(*) AS row_count,
    count(DISTINCT provider) AS providers, min(title) AS first_title, max(title) AS last_title
FROM @valid_rows GROUP BY show_id HAVING works > 1
