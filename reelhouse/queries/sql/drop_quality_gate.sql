SELECT *, invalid_rows * 5 <= total_rows AS accepted,
    CASE WHEN accepted THEN total_rows - invalid_rows ELSE 0 END AS published_rows,
    total_rows - published_rows AS held_rows
FROM (
    SELECT drop_id, count(DISTINCT line_no) AS total_rows,
        count(DISTINCT line_no) FILTER (NOT is_valid) AS invalid_rows
    FROM @judged_titles GROUP BY drop_id
)
