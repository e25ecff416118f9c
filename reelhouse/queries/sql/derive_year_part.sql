SELECT drop_id, line_no, release_year, date_added, year_part FROM @converted_titles
