SELECT seq, source_id, order_id, order_name, product_id, product_name, product_code, qty,
       price_unit, cost, price_subtotal, source_write_date
FROM line_rows WHERE fault IS NULL
