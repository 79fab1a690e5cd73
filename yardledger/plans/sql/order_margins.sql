SELECT o.source_id, name, state, count(l.source_id) AS line_count,
       round(coalesce(sum(price_subtotal), 0), 6) AS revenue,
       round(coalesce(sum(qty * cost), 0), 6) AS cost_value,
       round(coalesce(sum(price_subtotal - qty * cost), 0), 6) AS margin,
       count(*) FILTER (product_id != 0 AND cost = 0) AS uncosted_lines
FROM stored_orders o LEFT JOIN stored_order_lines l ON l.order_id = o.source_id GROUP BY ALL
