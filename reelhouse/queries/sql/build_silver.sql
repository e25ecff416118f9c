SELECT titles.* EXCLUDE (date_added_raw, duration_raw),
    coalesce(ratings.audience_group, 'Unknown') AS audience_group
FROM @valid_rows AS titles LEFT JOIN @rating_dimension AS ratings USING (rating)
