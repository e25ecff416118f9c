SELECT year_part, type_part, count(*) AS row_count FROM @scan_silver_table GROUP BY ALL
