SELECT * EXCLUDE (changed_at) FROM current_rows
