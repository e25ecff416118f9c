WITH silver_titles AS @silver_of_current_files SELECT * FROM @build_gold
