-- `sets` holds, per side and id, each compared column as the sorted list of its values.
WITH sets AS (
    SELECT is_stored, show_id, count(*) AS row_count,
        list_sort(list(DISTINCT to_json([COLUMNS(['cast', 'country', 'date_added', 'description',
            'director', 'duration_minutes', 'listed_in', 'rating', 'release_year', 'seasons',
            'title', 'type'])])::VARCHAR))
    FROM (SELECT *, true AS is_stored FROM silver_titles
        UNION ALL BY NAME SELECT *, false AS is_stored FROM @valid_rows)
    GROUP BY is_stored, show_id
), compared AS (
    SELECT show_id, coalesce(stored.row_count, 0) AS stored_rows,
        coalesce(fresh.row_count, 0) AS new_rows,
        nullif(concat_ws(',',
            CASE WHEN stored."cast" != fresh."cast" THEN 'cast' END,
            CASE WHEN stored.country != fresh.country THEN 'country' END,
            CASE WHEN stored.date_added != fresh.date_added THEN 'date_added' END,
            CASE WHEN stored.description != fresh.description THEN 'description' END,
            CASE WHEN stored.director != fresh.director THEN 'director' END,
            CASE WHEN stored.duration_minutes != fresh.duration_minutes THEN 'duration_minutes' END,
            CASE WHEN stored.listed_in != fresh.listed_in THEN 'listed_in' END,
            CASE WHEN stored.rating != fresh.rating THEN 'rating' END,
            CASE WHEN stored.release_year != fresh.release_year THEN 'release_year' END,
            CASE WHEN stored.seasons != fresh.seasons THEN 'seasons' END,
            CASE WHEN stored.title != fresh.title THEN 'title' END,
            CASE WHEN stored.type != fresh.type THEN 'type' END
        ), '') AS changed_columns
    FROM (FROM sets WHERE is_stored) AS stored
    FULL JOIN (FROM sets WHERE NOT is_stored) AS fresh USING (show_id)
)
SELECT *, CASE WHEN stored_rows = 0 THEN 'added' WHEN new_rows = 0 THEN 'removed'
    WHEN changed_columns IS NULL THEN 'unchanged' ELSE 'changed' END AS status
FROM compared
