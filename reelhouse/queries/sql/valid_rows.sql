SELECT * EXCLUDE (validation_error, lossless_error, is_valid) FROM @judged_titles WHERE is_valid
