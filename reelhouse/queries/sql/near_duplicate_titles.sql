WITH titles AS (
    SELECT DISTINCT show_id, type, release_year, lower(title) AS text FROM silver_titles
), pairs AS (
    -- Two edits of four-byte characters change at most eight bytes.
    SELECT a.show_id AS show_id_a, b.show_id AS show_id_b, @edits_between(a.text, b.text) AS edits
    FROM titles AS a JOIN titles AS b USING (type, release_year)
    WHERE a.show_id < b.show_id AND levenshtein(a.text, b.text) <= 8
)
SELECT show_id_a, show_id_b, min(edits) AS distance FROM pairs WHERE edits <= 2 GROUP BY ALL
