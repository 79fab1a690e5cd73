SELECT source_id, if(erp_state IS NULL, 'vanished', 'cancelled') AS reason, name,
       state AS stored_state, amount_total, synced_at,
       (SELECT count(*) FROM stored_order_lines l WHERE l.order_id = o.source_id) AS line_count
FROM stored_orders o
LEFT JOIN (SELECT source_id, arg_max(state, seq) AS erp_state FROM order_rows GROUP BY source_id)
    USING (source_id)
WHERE erp_state IS NULL OR (erp_state = 'cancel' AND state != 'cancel')
