SELECT DISTINCT picking_id, true AS written, NULL::VARCHAR AS error_msg
FROM completion_events JOIN order_names USING (order_id) WHERE picking_id != 0
