WITH named AS (
    SELECT show_id, 'director' AS role, unnest(directors) AS person,
        generate_subscripts(directors, 1) AS place FROM @listed_titles
    UNION ALL SELECT show_id, 'cast', unnest(cast_members), generate_subscripts(cast_members, 1)
    FROM @listed_titles
)
SELECT * FROM (SELECT show_id, role, person, min(place)::INT AS billing FROM named GROUP BY ALL)
JOIN (SELECT person, count(DISTINCT show_id) AS person_titles FROM named
    GROUP BY ALL) USING (person)
