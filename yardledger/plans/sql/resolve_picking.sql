SELECT event_id, order_id, order_source_id, picking_id
FROM completion_events LEFT JOIN order_names USING (order_id) WHERE feed = 'notice'
