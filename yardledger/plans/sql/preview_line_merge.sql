SELECT source_id, action,
       CASE action WHEN 'update' THEN concat_ws(',',
           if(n.order_id = s.order_id, NULL, 'order_id'),
           if(n.order_name = s.order_name, NULL, 'order_name'),
           if(n.product_id = s.product_id, NULL, 'product_id'),
           if(n.product_name = s.product_name, NULL, 'product_name'),
           if(n.product_code = s.product_code, NULL, 'product_code'),
           if(n.qty = s.qty, NULL, 'qty'),
           if(n.price_unit = s.price_unit, NULL, 'price_unit'),
           if(n.cost = s.cost, NULL, 'cost'),
           if(n.price_subtotal = s.price_subtotal, NULL, 'price_subtotal'),
           if(n.source_write_date = s.source_write_date, NULL, 'source_write_date'))
       END AS changed_columns
FROM synced_lines n LEFT JOIN stored_order_lines s USING (source_id)
