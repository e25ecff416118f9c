SELECT * EXCLUDE (action) FROM @merged_silver
