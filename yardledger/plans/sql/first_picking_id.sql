SELECT seq, source_id, picking_id, len(picking_ids)::INT AS picking_count
FROM order_rows WHERE source_id IS NOT NULL
