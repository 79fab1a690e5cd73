WITH RECURSIVE links AS (
    FROM (SELECT product_id, product_code FROM stored_order_lines
          UNION SELECT product_id, product_code FROM stored_stock
          UNION SELECT product_id, product_code FROM decoded_rows WHERE fault IS NULL)
    WHERE product_id != 0 AND product_code != ''
), reach (product_id, other) AS (
    SELECT product_id, product_id FROM links
    UNION
    SELECT r.product_id, b.product_id
    FROM reach r JOIN links a ON a.product_id = other JOIN links b USING (product_code)
)
SELECT product_id, min(other) AS group_id, count(DISTINCT other) AS group_size,
       count(DISTINCT product_code) AS code_count
FROM reach JOIN links USING (product_id) GROUP BY product_id HAVING group_size > 1
