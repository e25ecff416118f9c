SELECT grouping(year_part, type_part, audience_group, country)::INT AS level, year_part, type_part,
    audience_group, country,
    count(*) AS total_titles, count(DISTINCT show_id) AS distinct_titles
FROM (
    SELECT show_id, year_part, type_part, trim(audience_group, ' ') AS audience_group,
        trim(country, ' ') AS country
    FROM silver_titles WHERE year_part IS NOT NULL AND type_part IS NOT NULL
) GROUP BY CUBE (year_part, type_part, audience_group, country) HAVING count(*) > 0
