WITH makers AS (SELECT *, count(*) OVER (PARTITION BY country) AS titles
    FROM (SELECT DISTINCT show_id, country FROM @title_countries))
SELECT a.country AS country_a, b.country AS country_b, count(*) AS shared_titles,
    count(*) / (a.titles + b.titles - count(*)) AS overlap
FROM makers AS a JOIN makers AS b USING (show_id) WHERE a.country < b.country
GROUP BY a.country, b.country, a.titles, b.titles
