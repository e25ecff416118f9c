-- Each state counts for the commit that made it and against the next. Commit 5 changes nothing.
WITH merged AS MATERIALIZED (SELECT * EXCLUDE (action) FROM @merged_silver),
rolled_back AS MATERIALIZED (SELECT * EXCLUDE (outcome) FROM @silver_rollback),
states AS MATERIALIZED (
    SELECT * REPLACE (nullif(type_part, '') AS type_part) FROM (
        SELECT 1 AS commit_no, * FROM silver_titles
        UNION ALL BY NAME SELECT 2 AS commit_no, * FROM merged
        UNION ALL BY NAME (WITH silver_titles AS (FROM merged)
            SELECT 3 AS commit_no, * EXCLUDE (corrected_fields) FROM @silver_apply_corrections)
        UNION ALL BY NAME (WITH silver_titles AS (FROM rolled_back)
            SELECT 4 AS commit_no, * EXCLUDE (corrected_fields) FROM @silver_apply_corrections)
    )
)
SELECT * EXCLUDE (sign), sum(sign)::BIGINT AS row_change
FROM (
    SELECT *, 1 AS sign FROM states WHERE commit_no > 1
    UNION ALL SELECT * REPLACE (commit_no + 1 AS commit_no), -1 FROM states WHERE commit_no < 4
) GROUP BY ALL HAVING sum(sign) != 0
