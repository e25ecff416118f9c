SELECT show_id, cast_members, coalesce(names.country, spelling) AS country
FROM (SELECT show_id, cast_members, unnest(spellings) AS spelling FROM @listed_titles)
LEFT JOIN country_names AS names USING (spelling)
