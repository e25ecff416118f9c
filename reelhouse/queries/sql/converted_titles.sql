-- Every raw row parsed, defaulted and given its partition.
SELECT *, coalesce(release_year, year(date_added))::INT AS year_part,
    coalesce(type, 'UNKNOWN') AS type_part
FROM (
    SELECT
        * REPLACE (
            coalesce(director, 'UNKNOWN') AS director,
            coalesce("cast", 'UNKNOWN') AS "cast",
            coalesce(country, 'UNKNOWN') AS country,
            coalesce(rating, 'UNKNOWN') AS rating,
            coalesce(listed_in, 'UNKNOWN') AS listed_in,
            coalesce(description, 'UNKNOWN') AS description,
            CASE WHEN regexp_full_match(date_added_raw, '[A-Za-z]+ \d\d?, \d{4}')
                AND NOT ends_with(date_added_raw, '0000')
                THEN try_strptime(date_added_raw, '%B %d, %Y')::DATE END AS date_added,
            try_cast(regexp_extract(release_year, '^[ \t-\r]*([+-]?\d+)(\.\d*)?[ \t-\r]*$',
                1) AS INT) AS release_year
        ),
        CASE WHEN contains(lower(duration), 'min')
            THEN try_cast(regexp_extract(duration, '\d+') AS INT) END AS duration_minutes,
        CASE WHEN contains(lower(duration), 'season')
            THEN try_cast(regexp_extract(duration, '\d+') AS INT) END AS seasons
    FROM @clean_titles
)
