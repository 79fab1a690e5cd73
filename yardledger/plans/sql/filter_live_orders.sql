SELECT seq, source_id, state FROM order_rows WHERE fetched
