SELECT *, (row_number() OVER (PARTITION BY country ORDER BY titles DESC, person))::INT AS place
FROM (
    SELECT country, person, count(DISTINCT show_id) AS titles
    FROM (SELECT *, unnest(cast_members) AS person FROM @title_countries) GROUP BY ALL
) QUALIFY place <= 10
