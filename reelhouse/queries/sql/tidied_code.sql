-- DuckDB does not upper-case the sharp s as Unicode says.
upper(replace(@tidied($1), 'ß', 'SS'))
