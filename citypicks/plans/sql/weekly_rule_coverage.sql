WITH $common
SELECT day_category, hour, matching, start_hour AS rule_start, end_hour AS rule_end, categories FROM rule_cells
