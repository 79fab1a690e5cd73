WITH actions AS (
    SELECT 'sale_order' AS table_name, action FROM synced_orders
    UNION ALL SELECT 'sale_order_line', action FROM synced_lines
    UNION ALL SELECT 'inventory_stock', action FROM synced_stock
), everything AS (
    SELECT unnest(['sale_order', 'sale_order_line', 'inventory_stock']) AS table_name
    UNION ALL BY NAME SELECT table_name, fault, fetched AS passed FROM marked_rows
    UNION ALL BY NAME FROM actions
)
SELECT table_name,
       count(*) FILTER (fault = 'unreadable') AS unreadable,
       count(*) FILTER (passed) AS fetched,
       count(fault) FILTER (passed) AS faulty,
       count(*) FILTER (passed AND fault IS NULL) AS upserted,
       count(*) FILTER (action = 'insert') AS inserted,
       count(*) FILTER (action = 'update') AS updated,
       count(*) FILTER (action = 'keep') AS kept,
       count(action) AS total_rows
FROM everything GROUP BY table_name
