-- Every converted row with its reasons as of 2025: the default ones, and those that lose no row.
SELECT
    * EXCLUDE (reasons),
    nullif(array_to_string(list_filter(reasons, lambda r: r != 'INVALID_TYPE' OR type IS NOT NULL),
        ';'), '') AS validation_error,
    nullif(array_to_string(reasons, ';'), '') AS lossless_error,
    len(reasons) = 0 AS is_valid
FROM (
    SELECT *, list_filter([
        CASE WHEN show_id IS NULL THEN 'MISSING_SHOW_ID' END,
        CASE WHEN title IS NULL THEN 'MISSING_TITLE' END,
        CASE WHEN type IS NULL OR type NOT IN ('MOVIE', 'TV SHOW') THEN 'INVALID_TYPE' END,
        CASE WHEN release_year IS NULL OR release_year NOT BETWEEN 1900 AND 2026
            THEN 'INVALID_RELEASE_YEAR' END,
        CASE WHEN type = 'MOVIE' AND duration_minutes IS NULL THEN 'MISSING_DURATION_MINUTES' END,
        CASE WHEN type = 'TV SHOW' AND seasons IS NULL THEN 'MISSING_SEASONS' END
    ], lambda r: r IS NOT NULL) AS reasons
    FROM @converted_titles
)
