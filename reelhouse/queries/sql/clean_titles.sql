SELECT
    * REPLACE (
        @tidied(show_id) AS show_id,
        @tidied_code(type) AS type,
        @tidied(title) AS title,
        @tidied(director) AS director,
        @tidied("cast") AS "cast",
        @tidied(country) AS country,
        @tidied_code(rating) AS rating,
        @tidied(listed_in) AS listed_in,
        @tidied(description) AS description
    ),
    @tidied(duration) AS duration_raw,
    @tidied(date_added) AS date_added_raw
FROM raw_titles
