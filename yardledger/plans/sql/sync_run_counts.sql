SELECT table_name, count(*) FILTER (fault = 'unreadable') AS unreadable,
       count(*) FILTER (m.fetched) AS fetched, count(fault) FILTER (m.fetched) AS faulty,
       count(*) FILTER (m.fetched AND fault IS NULL) AS upserted
FROM unnest(['sale_order', 'sale_order_line', 'inventory_stock']) t (table_name)
LEFT JOIN marked_rows m USING (table_name) GROUP BY table_name
