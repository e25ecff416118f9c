-- The new text of the column named first, if `edits` has one, or else the second value.
CASE WHEN map_contains(edits, $1) THEN edits[$1] ELSE $2 END
