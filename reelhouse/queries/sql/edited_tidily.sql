-- As `edited`, for a stored column, whose new text is cleaned and defaulted.
CASE WHEN map_contains(edits, $1) THEN coalesce(@tidied(edits[$1]), 'UNKNOWN') ELSE $2 END
