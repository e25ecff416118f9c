CASE WHEN $1 IS NULL THEN 'deleted' WHEN $2 IS NULL THEN 'added'
    WHEN $1 = $2 THEN 'resent' ELSE 'rewritten' END
