SELECT source_id, seq, name, row_number() OVER (ORDER BY source_id) AS position FROM order_batch
