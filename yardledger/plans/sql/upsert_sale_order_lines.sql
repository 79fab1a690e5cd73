SELECT * FROM synced_lines
