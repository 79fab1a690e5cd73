SELECT source_id, synced_at, (DATE '2024-07-01' - synced_at::DATE)::INT AS age_days FROM synced_stock
