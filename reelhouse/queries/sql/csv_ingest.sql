WITH records AS @csv_records SELECT * FROM @record_titles
