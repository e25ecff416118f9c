-- Per id, a map from each field that was set to the last text issued for it.
SELECT show_id, map(list(field_name), list(new_value)) AS edits
FROM (
    FROM title_corrections WHERE op = 'set' AND field_name IS NOT NULL AND show_id IS NOT NULL
    QUALIFY row_number()
        OVER (PARTITION BY show_id, field_name ORDER BY issued_at DESC, correction_id DESC) = 1
) GROUP BY show_id
