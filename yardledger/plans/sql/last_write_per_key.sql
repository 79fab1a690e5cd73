SELECT table_name, source_id, seq, source_write_date FROM batch_rows
