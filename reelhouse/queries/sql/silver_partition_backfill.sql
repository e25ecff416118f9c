SELECT year_part, type_part, sum(before)::BIGINT AS rows_before, sum(after)::BIGINT AS rows_after
FROM (
    SELECT year_part, type_part, 1 AS before,
        CASE WHEN year_part BETWEEN 2015 AND 2019 THEN 0 ELSE 1 END AS after FROM @scan_silver_table
    UNION ALL SELECT year_part, type_part, 0, 1 FROM @valid_rows
    WHERE year_part BETWEEN 2015 AND 2019
) GROUP BY ALL
