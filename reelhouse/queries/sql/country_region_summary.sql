WITH spelled AS (
    SELECT row_id, unnest(CASE WHEN len(spellings) > 0 THEN spellings ELSE [NULL] END) AS spelling
    FROM (SELECT row_number() OVER () AS row_id, spellings FROM @listed_titles)
), places AS (
    SELECT DISTINCT row_id, coalesce(names.country, spelling, 'UNKNOWN') AS country,
        coalesce(names.region_name, 'Unknown') AS region_name
    FROM spelled LEFT JOIN country_names AS names USING (spelling)
), totals AS (
    SELECT country, region_name, count(*) AS total_titles, sum(weight) AS weighted_titles
    FROM (SELECT *, 1 / count(*) OVER (PARTITION BY row_id) AS weight FROM places) GROUP BY ALL
)
SELECT *, weighted_titles / sum(weighted_titles) OVER (PARTITION BY region_name) AS share_of_region
FROM totals
