WITH groups AS (
    SELECT summary, year_part, type_part, rating, audience_group, country,
        sum(stored)::BIGINT AS stored, sum(actual)::BIGINT AS actual
    FROM (
        SELECT *, coalesce(total_titles, 0) AS stored FROM gold_summaries
        UNION ALL BY NAME SELECT *, total_titles AS actual FROM @build_gold
    ) GROUP BY ALL
)
SELECT * EXCLUDE (stored, actual), coalesce(stored, 0) AS stored_total,
    coalesce(actual, 0) AS actual_total, stored_total - actual_total AS difference,
    CASE WHEN stored IS NULL THEN 'missing' WHEN actual IS NULL THEN 'orphaned'
        ELSE 'miscounted' END AS status
FROM groups WHERE difference != 0
