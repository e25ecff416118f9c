SELECT type, genre, count(*) FILTER (audience = 'Kids') AS kids,
    count(*) FILTER (audience = 'Teen') AS teen,
    count(*) FILTER (audience = 'Adult') AS adult,
    count(*) FILTER (audience NOT IN ('Kids', 'Teen', 'Adult')) AS "unknown",
    count(*) AS total_titles
FROM (SELECT type, unnest(list_distinct(genres)) AS genre,
    coalesce(trim(audience_group, ' '), '') AS audience FROM @listed_titles)
GROUP BY type, genre
