SELECT rating, show_id, type, title, director, "cast", country, date_added, release_year, duration,
    listed_in, description, duration_minutes, seasons, audience_group, year_part, type_part,
    updated_at, drop_id, line_no
FROM @build_silver
QUALIFY row_number()
    OVER (PARTITION BY show_id ORDER BY updated_at DESC NULLS LAST, drop_id DESC, line_no DESC) = 1
