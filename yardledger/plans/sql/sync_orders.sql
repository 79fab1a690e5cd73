SELECT * EXCLUDE (action),
       (SELECT count(*) FROM synced_lines l WHERE l.order_id = o.source_id) AS line_count
FROM synced_orders o
