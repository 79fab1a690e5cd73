SELECT id, if(id != 0 AND id IN (SELECT picking_id FROM completion_events
                                 JOIN order_names USING (order_id)), 'PLC_DONE', note) AS note
FROM pickings
