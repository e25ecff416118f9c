-- Each CSV record's fields, the header being record 1.
-- A line ends a record if the quotes so far are even.
WITH lines AS (
    SELECT file_id, unnest(parts) AS line, unnest(range(len(parts))) AS place, len(parts) AS last
    FROM (SELECT file_id, string_split(regexp_replace(body, '^\x{FEFF}', ''), chr(10)) AS parts
        FROM landing_files WHERE ends_with(object_key, '.csv'))
), open_quotes AS (
    SELECT *, coalesce(sum(length(line) - length(replace(line, '"', ''))) OVER (
        PARTITION BY file_id ORDER BY place ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
            0) % 2 AS inside
    FROM lines
), texts AS (
    SELECT file_id, record,
        regexp_replace(string_agg(line, chr(10) ORDER BY place), '\r$', '') AS text
    FROM (SELECT *, sum(1 - inside) OVER (PARTITION BY file_id ORDER BY place) AS record
        FROM open_quotes)
    GROUP BY ALL
)
SELECT file_id, row_number() OVER (PARTITION BY file_id ORDER BY record) AS record_no,
    list_transform(regexp_extract_all(text || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
        lambda f: CASE WHEN starts_with(f, '"') THEN replace(f[2:-2], '""', '"') ELSE f END)
            AS fields
FROM texts WHERE text != ''
