SELECT source_id, action FROM synced_orders
