WITH faults AS (
    SELECT show_id,
        year_part IS NULL OR type_part IS NULL AS null_partition,
        year_part != release_year OR type_part != type AS partition_mismatch,
        release_year IS NULL OR release_year NOT BETWEEN 1900 AND 2026 AS bad_release_year,
        (type = 'MOVIE' AND duration_minutes IS NULL)
            OR (type = 'TV SHOW' AND seasons IS NULL) AS missing_length,
        director || "cast" || country || titles.rating || listed_in || description IS NULL
            AS missing_default,
        regexp_matches(country, '^ | $') OR regexp_matches(titles.rating, '^ | $')
            OR regexp_matches(titles.audience_group, '^ | $') AS padded_dimension,
        trim(titles.audience_group, ' ') IS DISTINCT FROM coalesce(ratings.audience_group,
            'Unknown') AS wrong_audience,
        count(*) OVER (PARTITION BY show_id) > 1 AS repeated_show_id
    FROM silver_titles AS titles
    LEFT JOIN @rating_dimension AS ratings ON trim(titles.rating, ' ') = ratings.rating
)
SELECT check_name, count(*) FILTER (fails) AS failed_rows,
    min(show_id) FILTER (fails) AS example_show_id
FROM faults UNPIVOT INCLUDE NULLS (fails FOR check_name IN (COLUMNS(* EXCLUDE (show_id))))
GROUP BY check_name
