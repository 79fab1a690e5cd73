SELECT seq, source_id, state, source_write_date
FROM order_rows WHERE source_write_date >= '2024-06-10 00:00:00'
