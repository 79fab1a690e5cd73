SELECT source_id, id FROM synced_orders WHERE action = 'insert'
