SELECT seq, source_id,
       (doc -> 'name')::VARCHAR AS name,
       (doc -> 'partner_id')::VARCHAR AS partner_id,
       (doc -> 'state')::VARCHAR AS state,
       (doc -> 'date_order')::VARCHAR AS date_order,
       (doc -> 'picking_ids')::VARCHAR AS picking_ids,
       (doc -> 'amount_untaxed')::VARCHAR AS amount_untaxed,
       (doc -> 'amount_tax')::VARCHAR AS amount_tax,
       (doc -> 'amount_total')::VARCHAR AS amount_total,
       (doc -> 'write_date')::VARCHAR AS write_date
FROM parsed_rows WHERE model = 'sale.order' AND source_id IS NOT NULL
