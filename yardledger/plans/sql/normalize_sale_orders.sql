SELECT seq, source_id, name, partner_id, partner_name, state, date_order, picking_id,
       amount_untaxed, amount_tax, amount_total, source_write_date
FROM order_rows WHERE fault IS NULL
