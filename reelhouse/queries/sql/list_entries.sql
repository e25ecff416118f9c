list_filter(
    list_transform(string_split($1, ','), lambda entry: trim(entry, ' ')),
    lambda entry: entry NOT IN ('', 'UNKNOWN')
)
