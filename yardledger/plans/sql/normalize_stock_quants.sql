SELECT seq, source_id, product_id, product_name, product_code, location_id, location_name,
       quantity, reserved_quantity, source_write_date
FROM quant_rows WHERE fault IS NULL
