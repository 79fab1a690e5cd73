SELECT * FROM synced_stock
