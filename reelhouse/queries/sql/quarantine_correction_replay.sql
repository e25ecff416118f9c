WITH rejected AS MATERIALIZED (
    SELECT DISTINCT drop_id, line_no, edits, validation_error AS error_before
    FROM @quarantine_rows LEFT JOIN @winning_corrections USING (show_id)
), corrected AS (
    SELECT * REPLACE (
        @edited('type', type) AS type,
        @edited('title', title) AS title,
        @edited('director', director) AS director,
        @edited('cast', "cast") AS "cast",
        @edited('country', country) AS country,
        @edited('date_added', date_added) AS date_added,
        @edited('release_year', release_year) AS release_year,
        @edited('rating', rating) AS rating,
        @edited('duration', duration) AS duration,
        @edited('listed_in', listed_in) AS listed_in,
        @edited('description', description) AS description
    )
    FROM raw_titles JOIN rejected USING (drop_id, line_no)
), raw_titles AS (FROM corrected)
SELECT DISTINCT
    drop_id,
    line_no,
    show_id,
    coalesce(len(list_intersect(map_keys(edits), [
        'type', 'title', 'director', 'cast', 'country', 'date_added', 'release_year', 'rating',
        'duration', 'listed_in', 'description'
    ])), 0)::INT AS fields_set,
    error_before,
    lossless_error AS error_after,
    is_valid AS released
FROM @judged_titles
