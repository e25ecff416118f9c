-- The title columns of the well-formed `records`.
SELECT
    file_id,
    nullif(fields['show_id'], '') AS show_id,
    nullif(fields['type'], '') AS type,
    nullif(fields['title'], '') AS title,
    nullif(fields['director'], '') AS director,
    nullif(fields['cast'], '') AS "cast",
    nullif(fields['country'], '') AS country,
    nullif(fields['date_added'], '') AS date_added,
    nullif(fields['release_year'], '') AS release_year,
    nullif(fields['rating'], '') AS rating,
    nullif(fields['duration'], '') AS duration,
    nullif(fields['listed_in'], '') AS listed_in,
    nullif(fields['description'], '') AS description
FROM records WHERE fields IS NOT NULL
