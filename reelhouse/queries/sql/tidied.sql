nullif(@normalized($1), '')
