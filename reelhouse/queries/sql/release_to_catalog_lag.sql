SELECT year_added, type, count(*) AS total_titles, avg(age) AS mean_lag,
    list_sort(list(age))[(count(*) + 1) // 2]::INT AS median_lag,
    list_sort(list(age))[(9 * count(*) + 9) // 10]::INT AS p90_lag,
    count(*) FILTER (age <= 1) / count(*) AS fresh_share
FROM (SELECT year(date_added)::INT AS year_added, type, year(date_added) - release_year AS age
    FROM silver_titles)
WHERE age IS NOT NULL GROUP BY year_added, type
