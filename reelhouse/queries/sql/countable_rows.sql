SELECT * FROM @trim_dimensions WHERE year_part IS NOT NULL AND type_part IS NOT NULL
