WITH counted AS MATERIALIZED @countable_rows
SELECT 'titles_by_year_type' AS summary, year_part, type_part, count(*) AS total_titles FROM counted
GROUP BY ALL
UNION ALL BY NAME SELECT 'rating_summary' AS summary, rating, count(*) AS total_titles FROM counted
GROUP BY ALL
UNION ALL BY NAME SELECT 'audience_group_summary' AS summary, audience_group,
count(*) AS total_titles FROM counted GROUP BY ALL
UNION ALL BY NAME SELECT 'country_summary' AS summary, country, count(*) AS total_titles
FROM counted GROUP BY ALL
