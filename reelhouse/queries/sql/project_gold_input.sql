SELECT year_part, type_part, rating, audience_group, country FROM silver_titles
