SELECT * FROM @merged_silver
