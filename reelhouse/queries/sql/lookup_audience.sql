SELECT rating, drop_id, line_no, audience_group FROM @valid_rows
LEFT JOIN @rating_dimension USING (rating)
