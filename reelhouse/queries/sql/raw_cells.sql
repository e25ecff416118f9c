SELECT provider, column_name, value
FROM raw_titles
UNPIVOT INCLUDE NULLS (value FOR column_name IN (show_id, type, title, director, "cast", country,
    date_added, release_year, rating, duration, listed_in, description))
