WITH withdrawn AS (
    SELECT show_id FROM title_corrections WHERE op = 'delete' AND show_id IS NOT NULL
), corrected AS (
    SELECT * REPLACE (
        @edited_tidily('director', director) AS director,
        @edited_tidily('cast', "cast") AS "cast",
        @edited_tidily('country', country) AS country,
        CASE WHEN map_contains(edits, 'rating')
            THEN coalesce(@tidied_code(edits['rating']), 'UNKNOWN') ELSE rating END AS rating,
        @edited_tidily('listed_in', listed_in) AS listed_in,
        @edited_tidily('description', description) AS description
    )
    FROM silver_titles LEFT JOIN @winning_corrections USING (show_id)
    WHERE show_id NOT IN (FROM withdrawn)
)
SELECT
    corrected.* EXCLUDE (edits) REPLACE (
        CASE WHEN map_contains(edits, 'rating') THEN coalesce(ratings.audience_group, 'Unknown')
            ELSE corrected.audience_group END AS audience_group
    ),
    coalesce(len(list_intersect(
        map_keys(edits), ['director', 'cast', 'country', 'rating', 'listed_in', 'description']
    )), 0)::INT AS corrected_fields
FROM corrected LEFT JOIN @rating_dimension AS ratings USING (rating)
