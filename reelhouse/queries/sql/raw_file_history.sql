WITH entries AS (
    FROM @monthly_uploads
    QUALIFY row_number() OVER (
        PARTITION BY object_key, arrival ORDER BY uploaded_at DESC, file_id DESC) = 1
), steps AS (
    SELECT *, lag(body) OVER by_arrival AS earlier, lead(arrival) OVER by_arrival AS until_arrival
    FROM entries WINDOW by_arrival AS (PARTITION BY object_key ORDER BY arrival)
)
SELECT object_key, arrival, file_id, @kind_of_change(body, earlier) AS change, until_arrival
FROM steps
