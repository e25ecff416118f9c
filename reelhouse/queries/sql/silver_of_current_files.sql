WITH records AS MATERIALIZED @current_records, raw_titles AS @record_titles SELECT *
FROM @build_silver
