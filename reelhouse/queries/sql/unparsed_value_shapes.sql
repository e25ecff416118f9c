WITH given AS (
    SELECT *, @tidied(release_year) AS year_text FROM raw_titles
), raw_titles AS (FROM given), titles AS MATERIALIZED @converted_titles, missed AS (
    SELECT 'date_added' AS column_name, date_added_raw AS value FROM titles WHERE date_added IS NULL
    UNION ALL
    SELECT 'release_year', year_text FROM titles WHERE release_year IS NULL
    UNION ALL
    SELECT 'duration', duration_raw FROM titles WHERE duration_minutes IS NULL AND seasons IS NULL
)
SELECT
    column_name,
    regexp_replace(regexp_replace(value, '[A-Za-z]+', 'a', 'g'), '[0-9]', '9', 'g') AS shape,
    count(*) AS row_count,
    min(value) AS example
FROM missed
WHERE value IS NOT NULL
GROUP BY ALL
