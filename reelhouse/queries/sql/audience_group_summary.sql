SELECT audience_group, count(*) AS total_titles FROM @countable_rows GROUP BY ALL
