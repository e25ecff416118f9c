SELECT year_part, type_part, count(*) AS total_titles FROM @valid_rows GROUP BY ALL
