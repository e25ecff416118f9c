SELECT file_id, object_key,
    CASE WHEN body IS NULL THEN 'deletion' WHEN file_id IN (SELECT file_id FROM @current_files)
        THEN 'current' ELSE 'superseded' END AS state,
    strlen(body) AS size_bytes, coalesce(good, 0) AS good_records,
    coalesce(total - good, 0) AS malformed_records,
    CASE WHEN body != '' THEN nullif(min(file_id) OVER (PARTITION BY body), file_id) END AS copy_of
FROM landing_files
LEFT JOIN (SELECT file_id, count(fields) AS good, count(*) AS total FROM @file_records
    GROUP BY ALL) USING (file_id)
