WITH landing_files AS (FROM uploads WHERE arrival <= $1)
SELECT column_name, $1::BIGINT AS arrival, data_type AS found_type FROM @raw_table_discovery
