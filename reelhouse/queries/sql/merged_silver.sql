WITH incoming AS MATERIALIZED (SELECT * EXCLUDE (updated_at, drop_id, line_no)
    FROM @current_versions)
SELECT *, 'kept' AS action FROM silver_titles WHERE show_id NOT IN (SELECT show_id FROM incoming)
UNION ALL BY NAME
SELECT *,
    CASE WHEN show_id IN (SELECT show_id FROM silver_titles) THEN 'updated'
    ELSE 'inserted' END AS action FROM incoming
