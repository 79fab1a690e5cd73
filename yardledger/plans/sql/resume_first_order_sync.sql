SELECT table_name, source_id,
       CASE table_name WHEN 'sale_order'
            THEN row_number() OVER (PARTITION BY table_name ORDER BY source_id) END AS id,
       source_write_date, TIMESTAMP '2024-07-01 01:00:00' AS synced_at
FROM batch_rows WHERE table_name != 'inventory_stock'
