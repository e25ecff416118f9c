SELECT provider, code,
    count(*) FILTER (list_contains(string_split(validation_error, ';'), code)) AS failed_rows,
    count(*) FILTER (validation_error = code) AS sole_cause_rows,
    failed_rows / count(*) AS failure_rate
FROM (
    SELECT provider, validation_error,
        unnest(['MISSING_SHOW_ID', 'MISSING_TITLE', 'INVALID_TYPE', 'INVALID_RELEASE_YEAR',
        'MISSING_DURATION_MINUTES', 'MISSING_SEASONS']) AS code
    FROM @judged_titles
) GROUP BY provider, code
