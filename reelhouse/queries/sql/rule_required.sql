SELECT drop_id, line_no, show_id, title, show_id IS NOT NULL AND title IS NOT NULL AS is_valid,
    nullif(concat_ws(';', CASE WHEN show_id IS NULL THEN 'MISSING_SHOW_ID' END,
        CASE WHEN title IS NULL THEN 'MISSING_TITLE' END), '') AS validation_error
FROM @converted_titles
