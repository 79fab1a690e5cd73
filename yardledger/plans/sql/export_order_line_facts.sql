SELECT l.source_id, order_id, coalesce(strftime(date_order, '%Y-%m'), 'unknown') AS order_month,
       date_order, state, partner_id, partner_name, product_id, product_code, qty, price_subtotal,
       qty * cost AS line_cost
FROM synced_lines l LEFT JOIN synced_orders o ON l.order_id = o.source_id
