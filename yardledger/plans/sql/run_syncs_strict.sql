WITH stamps AS (
    SELECT 'sale_order' AS table_name, n.action, s.synced_at
    FROM synced_orders n LEFT JOIN stored_orders s USING (source_id)
    UNION ALL SELECT 'sale_order_line', n.action, s.synced_at
    FROM synced_lines n LEFT JOIN stored_order_lines s USING (source_id)
    UNION ALL SELECT 'inventory_stock', n.action, s.synced_at
    FROM synced_stock n LEFT JOIN stored_stock s USING (source_id)
), bad AS (
    SELECT table_name, count(fault) FILTER (fetched OR source_id IS NULL) AS bad_rows
    FROM unnest(['sale_order', 'sale_order_line', 'inventory_stock']) t (table_name)
    LEFT JOIN marked_rows USING (table_name) GROUP BY table_name
), attempts AS (
    SELECT *, attempt = 2 OR 0 = sum(bad_rows) OVER (
               PARTITION BY attempt, table_name = 'inventory_stock') AS written
    FROM bad, (VALUES (1, TIMESTAMP '2024-07-01 00:00:00'),
                      (2, TIMESTAMP '2024-07-01 01:00:00')) a (attempt, run_time)
)
SELECT attempt, table_name, if(written, 200, 500) AS status_code, bad_rows,
       count(action) FILTER (written OR action != 'insert') AS total_rows,
       count(action) FILTER ((written AND action != 'keep') OR synced_at = run_time) AS stamped_rows
FROM attempts LEFT JOIN stamps USING (table_name) GROUP BY ALL
