-- The first text with one byte for each character, the same in it and in the two other texts.
translate(
    $1,
    array_to_string(list_sort(list_distinct(string_split($2 || $3, ''))), ''),
    array_to_string(list_transform(range(1, 128), lambda code: chr(code::INT)), '')
)
