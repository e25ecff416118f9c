SELECT * FROM @file_records
WHERE fields IS NOT NULL AND file_id IN (SELECT file_id FROM @current_files)
