SELECT drop_id, line_no, director, "cast", country, rating, listed_in, description
FROM @converted_titles
