WITH known AS (
    SELECT as_of, type_part, audience_group
    FROM (SELECT DATE '2025-10-06' + 7 * week::INT AS as_of FROM range(13) AS weeks(week))
    JOIN @build_silver ON epoch_us(arrived_at) < epoch_us(as_of)
    QUALIFY row_number()
        OVER (PARTITION BY as_of, show_id ORDER BY updated_at DESC NULLS LAST, drop_id DESC,
        line_no DESC) = 1
)
SELECT *, count(*) AS total_titles FROM known GROUP BY ALL
