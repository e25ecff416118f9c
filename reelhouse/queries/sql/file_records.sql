SELECT * FROM @csv_records UNION ALL SELECT * FROM @jsonl_records
