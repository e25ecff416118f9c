WITH merged AS MATERIALIZED @merged_silver
SELECT summary, year_part, type_part, rating, audience_group, country,
    coalesce(sum(total_titles) FILTER (is_before), 0)::BIGINT AS total_before,
    coalesce(sum(total_titles) FILTER (NOT is_before), 0)::BIGINT AS total_after
FROM (
    SELECT *, true AS is_before FROM @build_gold
    UNION ALL BY NAME (WITH silver_titles AS (FROM merged) SELECT *, false AS is_before
        FROM @build_gold)
) GROUP BY ALL
