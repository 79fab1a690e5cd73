SELECT endpoint, event_id, status_code, reason, message FROM arrival_outcomes
UNION ALL
SELECT 'notice', event_id, status_code, reason,
       CASE reason WHEN 'ok' THEN 'OK'
            WHEN 'invalid_json' THEN 'Invalid JSON body.'
            WHEN 'not_an_object' THEN 'The body must be a JSON object.'
            WHEN 'missing_field' THEN 'Missing required field: order_id.'
            WHEN 'order_not_found' THEN format('order_id ''{}'' not found in sale_order.', order_id)
            WHEN 'no_picking' THEN format('order_id ''{}'' has no picking.', order_id)
            ELSE 'Error: the order''s picking does not exist.' END
FROM notice_outcomes
