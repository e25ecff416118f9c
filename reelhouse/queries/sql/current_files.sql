SELECT * FROM (
    FROM landing_files
    QUALIFY row_number() OVER (PARTITION BY object_key ORDER BY uploaded_at DESC, file_id DESC) = 1
) WHERE body IS NOT NULL
