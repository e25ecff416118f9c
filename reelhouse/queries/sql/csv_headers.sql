SELECT file_id, list_transform(fields, lambda n: lower(trim(n, ' '))) AS names FROM @csv_lines
WHERE record_no = 1
