WITH baskets AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS order_count,
           count(DISTINCT order_id) OVER () AS basket_count
    FROM (SELECT DISTINCT order_id, product_id FROM stored_order_lines
          WHERE order_id != 0 AND product_id != 0)
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS pair_orders,
       max(a.order_count) AS orders_a, max(b.order_count) AS orders_b,
       pair_orders * max(a.basket_count) / (orders_a * orders_b) AS lift
FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY 1, 2 HAVING count(*) >= 3
