SELECT drop_id, line_no, release_year,
    NOT contains(coalesce(titles.lossless_error, ''), 'INVALID_RELEASE_YEAR') AS is_valid,
    CASE WHEN contains(titles.validation_error, 'INVALID_RELEASE_YEAR')
        THEN 'INVALID_RELEASE_YEAR' END AS validation_error
FROM @judged_titles AS titles
