SELECT source_id, product_id, cost FROM line_batch
