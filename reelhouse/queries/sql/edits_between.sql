-- DuckDB counts edits in bytes, not in characters.
levenshtein(@bytes_for($1, $1, $2), @bytes_for($2, $1, $2))::INT
