SELECT rating, drop_id, line_no, audience_group FROM @build_silver
