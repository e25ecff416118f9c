-- `fields` is null for a malformed line.
WITH files AS (
    SELECT file_id, string_split(body, chr(10)) AS lines
    FROM landing_files
    WHERE ends_with(object_key, '.jsonl')
)
SELECT
    file_id,
    row_number() OVER (PARTITION BY file_id ORDER BY place) AS line_no,
    CASE WHEN json_valid(line) AND regexp_matches(line, '^\s*\{')
        THEN try_cast(try_cast(line AS JSON) AS MAP(VARCHAR, VARCHAR)) END AS fields,
    'NOT_ONE_JSON_OBJECT' AS fault
FROM (SELECT file_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS place FROM files)
WHERE regexp_matches(line, '[^ \t-\r]')
