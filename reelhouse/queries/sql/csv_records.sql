-- `fields` is null for a malformed record.
SELECT file_id, record_no - 1 AS line_no,
    CASE WHEN len(lines.fields) = len(names) THEN map(names, lines.fields) END AS fields,
    CASE WHEN len(lines.fields) < len(names) THEN 'TOO_FEW_FIELDS'
        ELSE 'TOO_MANY_FIELDS' END AS fault
FROM @csv_lines AS lines JOIN @csv_headers USING (file_id) WHERE record_no > 1
