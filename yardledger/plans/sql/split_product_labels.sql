SELECT model, seq, field, target_id AS product_id, product_name, product_code
FROM field_values WHERE kind = 'product'
