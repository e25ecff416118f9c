WITH merged AS MATERIALIZED @merged_silver,
rolled_back AS MATERIALIZED @silver_rollback,
retracted AS MATERIALIZED (
    SELECT show_id FROM @current_versions
    WHERE drop_id IN (SELECT drop_id FROM @drop_quality_gate WHERE NOT accepted)
)
SELECT summary, year_part, type_part, rating, audience_group, country,
    coalesce(sum(total_titles) FILTER (kind = 'before'), 0)::BIGINT AS total_before,
    coalesce(sum(total_titles) FILTER (kind = 'removed'), 0)::BIGINT AS removed_rows,
    coalesce(sum(total_titles) FILTER (kind = 'restored'), 0)::BIGINT AS restored_rows,
    coalesce(sum(total_titles) FILTER (kind = 'after'), 0)::BIGINT AS total_after
FROM (
    (WITH silver_titles AS (FROM merged) SELECT *, 'before' AS kind FROM @build_gold)
    UNION ALL (WITH silver_titles AS (FROM merged WHERE show_id IN (FROM retracted))
        SELECT *, 'removed' FROM @build_gold)
    UNION ALL (WITH silver_titles AS (FROM rolled_back WHERE outcome != 'untouched')
        SELECT *, 'restored' FROM @build_gold)
    UNION ALL (WITH silver_titles AS (FROM rolled_back) SELECT *, 'after' FROM @build_gold)
) GROUP BY ALL
