WITH decades AS (
    SELECT type, (floor(release_year / 10) * 10)::INT AS decade, count(*) AS total_titles,
        avg(length) AS mean_length,
        stddev_samp(length) AS stddev_length, min(length) AS min_length, max(length) AS max_length
    FROM (SELECT *,
        CASE type WHEN 'MOVIE' THEN duration_minutes WHEN 'TV SHOW' THEN seasons END AS length
    FROM silver_titles)
    WHERE length IS NOT NULL AND release_year IS NOT NULL GROUP BY ALL
)
SELECT this.*, before.mean_length AS previous_mean
FROM decades AS this
LEFT JOIN decades AS before ON this.type = before.type AND this.decade = before.decade + 10
