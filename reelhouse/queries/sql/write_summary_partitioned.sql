SELECT year_part, type_part, count(*) AS total_titles FROM @countable_rows GROUP BY ALL
