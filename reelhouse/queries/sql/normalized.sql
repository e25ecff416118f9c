-- DuckDB's \s lacks the vertical tab, hence the range.
trim(regexp_replace(translate($1, '“”', '""'), '[ \t-\r]+', ' ', 'g'), ' ')
