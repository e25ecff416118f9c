SELECT * FROM silver_titles WHERE year_part BETWEEN 2020 AND 2024 AND type_part = 'MOVIE'
