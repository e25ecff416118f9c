SELECT drop_id, line_no, type, duration_minutes,
    NOT contains(coalesce(titles.lossless_error, ''), 'MISSING_DURATION_MINUTES') AS is_valid,
    CASE WHEN contains(titles.validation_error, 'MISSING_DURATION_MINUTES')
        THEN 'MISSING_DURATION_MINUTES' END AS validation_error
FROM @judged_titles AS titles
