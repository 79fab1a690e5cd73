SELECT source_id, if(s.id IS NULL, 'insert', 'update') AS change_type,
       s.state AS old_state, b.state AS new_state,
       s.picking_id AS old_picking_id, b.picking_id AS new_picking_id,
       s.amount_total AS old_amount_total, b.amount_total AS new_amount_total
FROM order_batch b LEFT JOIN stored_orders s USING (source_id)
WHERE s.id IS NULL OR s.name != b.name OR s.partner_id != b.partner_id
   OR s.partner_name != b.partner_name OR s.state != b.state OR s.date_order != b.date_order
   OR s.picking_id != b.picking_id OR s.amount_untaxed != b.amount_untaxed
   OR s.amount_tax != b.amount_tax OR s.amount_total != b.amount_total
