SELECT * FROM @current_versions
JOIN (SELECT show_id, count(DISTINCT (drop_id, line_no)) AS versions FROM @valid_rows
    GROUP BY ALL) USING (show_id)
