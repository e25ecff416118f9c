SELECT * EXCLUDE (lossless_error, is_valid) FROM @judged_titles WHERE validation_error IS NOT NULL
