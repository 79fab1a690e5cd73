SELECT *, sum(qty) OVER (w RANGE INTERVAL 6 DAY PRECEDING) AS qty_7d,
       sum(qty) OVER (w RANGE INTERVAL 27 DAY PRECEDING) AS qty_28d
FROM (SELECT product_id, date_order::DATE AS order_day, sum(qty) AS qty FROM headed_lines
      WHERE confirmed AND qty > 0 AND product_id != 0 GROUP BY ALL)
WINDOW w AS (PARTITION BY product_id ORDER BY order_day)
