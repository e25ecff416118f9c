WITH runs AS (
    SELECT run_date, year(run_date)::INT AS run_year, run_year + 1 AS max_release_year
    FROM (VALUES (DATE '2024-12-31'), (DATE '2025-01-01'), (DATE '2025-12-31'), (DATE '2026-01-01'))
        AS days(run_date)
), judged AS (
    SELECT run_date, type, release_year > max_release_year AS too_new,
        coalesce(release_year BETWEEN 1900 AND max_release_year, false)
            AND coalesce(validation_error, 'INVALID_RELEASE_YEAR') = 'INVALID_RELEASE_YEAR' AS passes
    FROM @judged_titles, runs
)
SELECT runs.*, count(*) FILTER (passes AND type IS NOT NULL) AS silver_rows,
    count(*) FILTER (NOT passes) AS quarantine_rows,
    count(*) FILTER (passes AND type IS NULL) AS lost_rows,
    count(*) FILTER (too_new) AS too_new_rows
FROM runs LEFT JOIN judged USING (run_date) GROUP BY ALL
