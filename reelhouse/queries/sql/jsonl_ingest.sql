WITH records AS @jsonl_records SELECT * FROM @record_titles
