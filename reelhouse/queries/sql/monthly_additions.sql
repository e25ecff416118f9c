WITH dated AS (SELECT type, date_trunc('month', date_added)::DATE AS month_start FROM silver_titles
    WHERE date_added IS NOT NULL),
months AS (SELECT unnest(generate_series(min(month_start), max(month_start),
    INTERVAL 1 MONTH))::DATE AS month_start FROM dated),
counts AS (
    SELECT type, month_start, coalesce(n, 0) AS added
    FROM (SELECT type, unnest((SELECT list(month_start) FROM months)) AS month_start
        FROM (SELECT DISTINCT type FROM dated))
    LEFT JOIN (SELECT type, month_start, count(*) AS n FROM dated
        GROUP BY ALL) USING (type, month_start)
)
SELECT *, (sum(added) OVER by_month)::BIGINT AS running_total,
    lag(added, 12) OVER by_month AS added_year_before
FROM counts WINDOW by_month AS (PARTITION BY type ORDER BY month_start)
