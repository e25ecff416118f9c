WITH compared AS (
    SELECT file_id, provider, uploaded_at, names, lag(names) OVER by_time AS before,
        lag(file_id) OVER by_time AS previous_file_id
    FROM @csv_headers JOIN landing_files USING (file_id)
    WINDOW by_time AS (PARTITION BY provider ORDER BY uploaded_at, file_id)
)
SELECT file_id, column_name,
    CASE WHEN list_contains(names, column_name) THEN 'added' ELSE 'deprecated' END AS change,
    provider, uploaded_at, previous_file_id
FROM (SELECT *, unnest(list_distinct(names || before)) AS column_name FROM compared
    WHERE before IS NOT NULL)
WHERE list_contains(names, column_name) != list_contains(before, column_name)
