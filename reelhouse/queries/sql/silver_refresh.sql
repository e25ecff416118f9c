SELECT * FROM @build_silver
