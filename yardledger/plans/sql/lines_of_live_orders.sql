SELECT seq, source_id, order_id FROM line_rows WHERE fetched
