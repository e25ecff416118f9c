SELECT drop_id, line_no, show_id, type, title, release_year, rating,
    coalesce(audience_group, 'Unknown') AS audience_group
FROM @judged_titles LEFT JOIN @rating_dimension USING (rating)
WHERE release_year = 2027 AND lossless_error = 'INVALID_RELEASE_YEAR'
