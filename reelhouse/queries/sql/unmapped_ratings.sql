SELECT rating, count(*) AS row_count, count(DISTINCT show_id) AS titles,
    count(DISTINCT provider) AS providers, min(arrived_at) AS first_arrived_at
FROM @valid_rows WHERE rating NOT IN (SELECT rating FROM @rating_dimension) GROUP BY rating
