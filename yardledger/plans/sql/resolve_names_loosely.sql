SELECT event_id, order_id, o.source_id, o.picking_id,
       o.source_id IS NOT NULL AND o.source_id IS DISTINCT FROM order_source_id AS differs
FROM station_rows LEFT JOIN order_names USING (order_id)
LEFT JOIN stored_orders o ON lower(rtrim(name, ' ')) = lower(rtrim(order_id, ' '))
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY o.source_id) = 1
