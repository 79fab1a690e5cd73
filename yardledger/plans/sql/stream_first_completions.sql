SELECT picking_id, event_time AS completed_at, feed, event_id,
       count(*) OVER (PARTITION BY picking_id) AS signal_count
FROM completion_events JOIN order_names USING (order_id) WHERE picking_id != 0
QUALIFY row_number() OVER (PARTITION BY picking_id ORDER BY event_time, feed, event_id) = 1
