WITH directed AS (SELECT show_id, release_year, cast_members, unnest(directors) AS director
    FROM @listed_titles)
SELECT director, cast_member, count(DISTINCT show_id) AS titles, min(release_year) AS first_year,
    max(release_year) AS last_year,
    count(DISTINCT show_id) / min(career) AS director_share
FROM (SELECT *, unnest(cast_members) AS cast_member FROM directed)
JOIN (SELECT director, count(DISTINCT show_id) AS career FROM directed
    GROUP BY ALL) USING (director)
WHERE director != cast_member GROUP BY director, cast_member HAVING titles >= 3
