SELECT level, if(level = 'total', '', strftime(date_order, '%Y-%m')) AS order_month,
       if(level = 'product', l.product_id, 0) AS product_id, count(DISTINCT order_id) AS order_count,
       round(sum(l.qty), 6) AS qty, round(sum(price_subtotal), 6) AS revenue,
       round(sum(l.qty * cost), 6) AS cost_value
FROM headed_lines l, unnest(['product', 'month', 'total']) levels (level)
WHERE confirmed GROUP BY 1, 2, 3
