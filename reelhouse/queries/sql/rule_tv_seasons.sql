SELECT drop_id, line_no, type, seasons,
    NOT contains(coalesce(titles.lossless_error, ''), 'MISSING_SEASONS') AS is_valid,
    CASE WHEN contains(titles.validation_error, 'MISSING_SEASONS')
        THEN 'MISSING_SEASONS' END AS validation_error
FROM @judged_titles AS titles
