WITH pointers AS (
    SELECT 'order_picking' AS relation, 'pickings' AS target, source_id, unnest(picking_ids) AS id
    FROM current_rows WHERE model = 'sale.order'
    UNION SELECT 'line_order', 'erp_orders', source_id, order_id
    FROM current_rows WHERE model = 'sale.order.line'
    UNION SELECT 'line_product', 'erp_products', source_id, product_id
    FROM current_rows WHERE model = 'sale.order.line'
    UNION SELECT 'quant_product', 'erp_products', source_id, product_id
    FROM current_rows WHERE model = 'stock.quant'
    UNION SELECT 'quant_location', 'erp_locations', source_id, location_id
    FROM current_rows WHERE model = 'stock.quant'
), held AS (
    SELECT source_table AS target, source_id AS id FROM parsed_rows
    UNION SELECT 'pickings', id FROM pickings
)
SELECT relation, id AS missing_id, count(*) AS referrer_count, min(source_id) AS first_referrer
FROM pointers ANTI JOIN held USING (target, id) WHERE id != 0 GROUP BY ALL
