SELECT * EXCLUDE (action) FROM synced_lines
