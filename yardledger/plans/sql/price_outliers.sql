SELECT source_id, product_id, price_unit, median(price_unit) OVER w AS median_price,
       if(price_unit < median_price, 'low', 'high') AS direction
FROM stored_order_lines WHERE product_id != 0
WINDOW w AS (PARTITION BY product_id)
QUALIFY count(*) OVER w >= 5 AND median_price > 0
    AND price_unit NOT BETWEEN median_price / 2 AND median_price * 2
