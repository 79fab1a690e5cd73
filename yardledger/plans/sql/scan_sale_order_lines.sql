SELECT seq, source_id, fault, bad_field, long_field FROM line_rows
