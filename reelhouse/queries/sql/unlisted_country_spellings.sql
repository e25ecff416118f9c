WITH unlisted AS (
    SELECT spelling, lower(spelling) AS text, count(*) AS row_count
    FROM (SELECT unnest(list_distinct(spellings)) AS spelling FROM @listed_titles)
    WHERE spelling NOT IN (SELECT spelling FROM country_names)
    GROUP BY spelling
), pairs AS (
    SELECT spelling, country AS suggested_country, @edits_between(text, listed) AS distance
    FROM unlisted
    JOIN (SELECT lower(spelling) AS listed, country FROM country_names)
        ON abs(length(text) - length(listed)) <= 2
), closest AS (
    FROM pairs
    WHERE distance <= 2
    QUALIFY row_number() OVER (PARTITION BY spelling ORDER BY distance, suggested_country) = 1
)
SELECT * EXCLUDE (text) FROM unlisted LEFT JOIN closest USING (spelling)
