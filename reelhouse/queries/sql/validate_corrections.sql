WITH known AS (SELECT show_id FROM silver_titles UNION SELECT show_id FROM @clean_titles
    WHERE show_id IS NOT NULL)
SELECT *, validation_error IS NULL AS is_valid
FROM (SELECT DISTINCT correction_id, nullif(concat_ws(';',
    CASE WHEN NOT regexp_matches(coalesce(show_id, ''), '[^ \t-\r]') THEN 'MISSING_SHOW_ID' END,
    CASE WHEN op NOT IN ('set', 'delete') THEN 'INVALID_OP' END,
    CASE WHEN op = 'set'
        AND coalesce(field_name, '') NOT IN ('type', 'title', 'director', 'cast', 'country',
        'date_added', 'release_year', 'rating', 'duration', 'listed_in', 'description')
        THEN 'INVALID_FIELD' END,
    CASE WHEN op = 'set' AND NOT regexp_matches(coalesce(new_value, ''), '[^ \t-\r]')
        THEN 'MISSING_VALUE' END,
    CASE WHEN regexp_matches(show_id, '[^ \t-\r]') AND show_id NOT IN (FROM known)
        THEN 'UNKNOWN_TITLE' END
), '') AS validation_error FROM title_corrections)
