WITH edits AS (
    FROM @build_silver WHERE updated_at IS NOT NULL
    QUALIFY row_number()
        OVER (PARTITION BY show_id, updated_at ORDER BY drop_id DESC, line_no DESC) = 1
), starts AS (
    FROM edits
    QUALIFY rating IS DISTINCT FROM lag(rating) OVER (PARTITION BY show_id ORDER BY updated_at)
)
SELECT show_id, (row_number() OVER by_time)::INT AS version, rating, audience_group,
    updated_at AS valid_from,
    lead(updated_at) OVER by_time AS valid_to, lead(updated_at) OVER by_time IS NULL AS is_current
FROM starts WINDOW by_time AS (PARTITION BY show_id ORDER BY updated_at)
