-- A folder name cannot tell the empty string from null.
SELECT * REPLACE (nullif(type_part, '') AS type_part) FROM silver_titles
