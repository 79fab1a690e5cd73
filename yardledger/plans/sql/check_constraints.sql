WITH counts AS (
    SELECT t.table_name, count(seq) AS checked_rows, count(bad_field) AS not_null,
           count(long_field) AS max_length, count(seq) - count(DISTINCT source_id) AS unique_key
    FROM unnest(['sale_order', 'sale_order_line', 'inventory_stock']) t (table_name)
    LEFT JOIN marked_rows m ON m.table_name = t.table_name AND fetched
    GROUP BY t.table_name
)
SELECT table_name, rule, checked_rows, violations, violations = 0 AS passed
FROM counts UNPIVOT (violations FOR rule IN (not_null, max_length, unique_key))
