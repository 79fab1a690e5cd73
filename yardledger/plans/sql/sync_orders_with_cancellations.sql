WITH batch AS (FROM current_rows WHERE model = 'sale.order')
SELECT * FROM stored_orders ANTI JOIN batch USING (source_id)
UNION ALL
SELECT coalesce(s.id, (SELECT coalesce(max(id), 0) FROM stored_orders)
                      + row_number() OVER (PARTITION BY s.id ORDER BY source_id)),
       source_id, b.name, b.partner_id, b.partner_name, b.state, b.date_order,
       coalesce(b.picking_ids[1], 0), b.amount_untaxed, b.amount_tax, b.amount_total,
       b.source_write_date, TIMESTAMP '2024-07-01'
FROM batch b LEFT JOIN stored_orders s USING (source_id)
