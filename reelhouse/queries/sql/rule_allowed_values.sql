SELECT drop_id, line_no, type,
    NOT contains(coalesce(titles.lossless_error, ''), 'INVALID_TYPE') AS is_valid,
    CASE WHEN contains(titles.validation_error, 'INVALID_TYPE')
        THEN 'INVALID_TYPE' END AS validation_error
FROM @judged_titles AS titles
