SELECT provider, fault, count(*) AS records, count(DISTINCT file_id) AS files,
    min(file_id) AS first_file_id, first(line_no ORDER BY file_id, line_no)::INT AS first_line_no
FROM @file_records JOIN landing_files USING (file_id) WHERE fields IS NULL GROUP BY provider, fault
