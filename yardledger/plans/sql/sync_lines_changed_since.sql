WITH batch AS (
    FROM line_rows WHERE fault IS NULL AND source_write_date >= '2024-06-10 00:00:00'
    QUALIFY seq = max(seq) OVER (PARTITION BY source_id)
)
SELECT * FROM stored_order_lines ANTI JOIN batch USING (source_id)
UNION ALL
SELECT source_id, order_id, order_name, product_id, product_name, product_code, qty, price_unit,
       cost, price_subtotal, source_write_date, TIMESTAMP '2024-07-01'
FROM batch
