SELECT unnest(['G', 'PG', 'TV-Y', 'TV-Y7', 'TV-G']) AS rating, 'Kids' AS audience_group
UNION ALL SELECT unnest(['PG-13', 'TV-PG', 'TV-14']), 'Teen'
UNION ALL SELECT unnest(['R', 'NC-17', 'TV-MA']), 'Adult'
UNION ALL SELECT 'UNKNOWN', 'Unknown'
