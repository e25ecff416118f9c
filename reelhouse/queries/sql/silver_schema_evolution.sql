WITH records AS MATERIALIZED (SELECT * FROM @file_records WHERE fields IS NOT NULL),
numbered AS (SELECT * REPLACE (file_id * 1000000000 + line_no AS file_id) FROM records),
raw_titles AS (
    SELECT titles.*, uploaded_at, nullif(fields['audio_language'], '') AS audio_language,
        nullif(fields['critic_score'], '') AS critic_score, nullif(fields['episodes'], '') AS episodes
    FROM (WITH records AS (FROM numbered) SELECT * FROM @record_titles) AS titles
    JOIN numbered USING (file_id) JOIN landing_files ON landing_files.file_id = titles.file_id // 1000000000
), versions AS MATERIALIZED (
    SELECT *, uploaded_at < TIMESTAMPTZ '2025-11-15 00:00:00+00' AS is_early FROM @build_silver
)
SELECT *, 'kept' AS action FROM silver_titles WHERE show_id NOT IN (SELECT show_id FROM versions)
UNION ALL BY NAME
SELECT * EXCLUDE (file_id, uploaded_at, is_early),
    CASE WHEN is_early THEN 'kept'
        WHEN show_id IN (SELECT show_id FROM silver_titles UNION SELECT show_id FROM versions WHERE is_early)
        THEN 'updated' ELSE 'inserted' END AS action
FROM versions QUALIFY row_number() OVER (PARTITION BY show_id ORDER BY uploaded_at DESC, file_id DESC) = 1
