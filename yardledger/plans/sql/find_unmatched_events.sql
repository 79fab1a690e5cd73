SELECT *, count(*) OVER (PARTITION BY order_id) AS name_events
FROM completion_events ANTI JOIN order_names USING (order_id)
