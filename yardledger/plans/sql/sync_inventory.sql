SELECT * EXCLUDE (action) FROM synced_stock
