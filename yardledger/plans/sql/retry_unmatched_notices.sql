SELECT event_id, order_id, if(earlier.picking_id = 0, 'no_picking', 'order_not_found') AS first_reason,
       CASE WHEN later.picking_id IS NULL THEN 'order_not_found'
            WHEN later.picking_id = 0 THEN 'no_picking' ELSE 'resolved' END AS retry_reason,
       later.picking_id
FROM completion_events LEFT JOIN order_names earlier USING (order_id)
LEFT JOIN (SELECT name AS order_id, arg_min(picking_id, source_id) AS picking_id
           FROM synced_orders GROUP BY name) later USING (order_id)
WHERE feed = 'notice' AND coalesce(earlier.picking_id, 0) = 0
