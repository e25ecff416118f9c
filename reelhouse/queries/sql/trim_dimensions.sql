SELECT year_part, type_part, trim(rating, ' ') AS rating,
    trim(audience_group, ' ') AS audience_group, trim(country, ' ') AS country
FROM silver_titles
