-- The first month is an arrival even without uploads; a later one is not.
SELECT * EXCLUDE (period),
    dense_rank() OVER (ORDER BY period) + (min(period) OVER () > 0)::BIGINT AS arrival
FROM (
    SELECT *, (uploaded_at >= TIMESTAMPTZ '2025-11-01 00:00:00+00')::INT
        + (uploaded_at >= TIMESTAMPTZ '2025-12-01 00:00:00+00')::INT AS period
    FROM landing_files
)
