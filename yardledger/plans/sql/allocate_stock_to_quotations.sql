SELECT source_id, order_id, product_id, qty,
       sum(qty) OVER (PARTITION BY product_id ORDER BY date_order, source_id) - qty AS qty_ahead,
       greatest(0, least(qty, coalesce(free, 0) - qty_ahead)) AS allocated
FROM headed_lines
LEFT JOIN (SELECT product_id, sum(quantity) - sum(reserved_quantity) AS free
           FROM stored_stock GROUP BY product_id) USING (product_id)
WHERE state IN ('draft', 'sent') AND qty > 0 AND product_id != 0
