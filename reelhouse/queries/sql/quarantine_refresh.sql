SELECT * FROM @quarantine_rows
