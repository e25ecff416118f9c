WITH formats(date_format, layout) AS (
    VALUES
        ('yyyy-MM-dd', '\d{4}-\d\d-\d\d'),
        ('MMM d, yyyy', '[A-Za-z]{3} \d\d?, \d{4}'),
        ('MMMM d yyyy', '[A-Za-z]+ \d\d? \d{4}'),
        ('d MMMM yyyy', '\d\d? [A-Za-z]+ \d{4}')
), missed AS (
    SELECT DISTINCT drop_id, line_no, provider, date_added_raw,
        try_strptime(date_added_raw,
        ['%Y-%m-%d', '%b %d, %Y', '%B %d %Y', '%d %B %Y'])::DATE AS reading
    FROM @converted_titles WHERE date_added IS NULL
)
SELECT drop_id, line_no, provider, date_added_raw, date_format, reading AS date_added
FROM missed JOIN formats ON regexp_full_match(date_added_raw, layout) WHERE reading IS NOT NULL
