-- The stored catalog with its lists split into their kept entries.
SELECT
    *,
    @list_entries(director) AS directors,
    @list_entries("cast") AS cast_members,
    @list_entries(country) AS spellings,
    @list_entries(listed_in) AS genres
FROM silver_titles
