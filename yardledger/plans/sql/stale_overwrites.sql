WITH versions AS (
    SELECT table_name, source_id, source_write_date FROM marked_rows WHERE fetched AND fault IS NULL
    UNION ALL SELECT 'sale_order', source_id, source_write_date FROM stored_orders
    UNION ALL SELECT 'sale_order_line', source_id, source_write_date FROM stored_order_lines
    UNION ALL SELECT 'inventory_stock', source_id, source_write_date FROM stored_stock
)
SELECT table_name, source_id, seq AS winner_seq, b.source_write_date AS winner_write_date,
       max(v.source_write_date) AS newest_write_date
FROM batch_rows b JOIN versions v USING (table_name, source_id)
WHERE b.source_write_date != '' AND b.source_write_date < v.source_write_date GROUP BY ALL
