WITH tidy AS (
    SELECT stored,
        coalesce(@tidied_code(rating), 'UNKNOWN') AS rating,
        @tidied(show_id) AS show_id,
        @tidied_code(type) AS type,
        @tidied(title) AS title,
        coalesce(@tidied(director), 'UNKNOWN') AS director,
        coalesce(@tidied("cast"), 'UNKNOWN') AS "cast",
        coalesce(@tidied(country), 'UNKNOWN') AS country,
        coalesce(@tidied(listed_in), 'UNKNOWN') AS listed_in,
        coalesce(@tidied(description), 'UNKNOWN') AS description,
        date_added, release_year, duration, duration_minutes, seasons
    FROM silver_titles AS stored
), judged AS (
    SELECT tidy.*,
        coalesce(ratings.audience_group, 'Unknown') AS audience_group,
        coalesce(release_year, year(date_added))::INT AS year_part,
        coalesce(type, 'UNKNOWN') AS type_part,
        nullif(concat_ws(';',
            CASE WHEN show_id IS NULL THEN 'MISSING_SHOW_ID' END,
            CASE WHEN title IS NULL THEN 'MISSING_TITLE' END,
            CASE WHEN type IS NULL OR type NOT IN ('MOVIE', 'TV SHOW') THEN 'INVALID_TYPE' END,
            CASE WHEN release_year IS NULL OR release_year NOT BETWEEN 1900 AND 2026
                THEN 'INVALID_RELEASE_YEAR' END,
            CASE WHEN type = 'MOVIE' AND duration_minutes IS NULL
                THEN 'MISSING_DURATION_MINUTES' END,
            CASE WHEN type = 'TV SHOW' AND seasons IS NULL THEN 'MISSING_SEASONS' END
        ), '') AS validation_error
    FROM tidy LEFT JOIN @rating_dimension AS ratings USING (rating)
)
SELECT
    * EXCLUDE (stored)
        REPLACE (CASE WHEN validation_error IS NULL THEN audience_group END AS audience_group),
    CASE WHEN validation_error IS NOT NULL THEN 'quarantined'
        WHEN [rating, show_id, type, title, director, "cast", country, listed_in, description,
            audience_group, year_part::TEXT, type_part]
        IS NOT DISTINCT FROM [stored.rating, stored.show_id, stored.type, stored.title,
            stored.director, stored."cast", stored.country, stored.listed_in, stored.description,
            stored.audience_group, stored.year_part::TEXT, stored.type_part]
        THEN 'kept' ELSE 'repaired' END AS action
FROM judged
