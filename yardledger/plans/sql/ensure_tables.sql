SELECT 'sale_order' AS table_name, false AS created, count(*) AS row_count,
       'id,source_id,name,partner_id,partner_name,state,date_order,picking_id,amount_untaxed,'
       || 'amount_tax,amount_total,source_write_date,synced_at' AS column_names
FROM stored_orders
UNION ALL
SELECT 'inventory_stock', false, count(*),
       'source_id,product_id,product_name,product_code,location_id,location_name,quantity,'
       || 'reserved_quantity,source_write_date,synced_at'
FROM stored_stock
UNION ALL
SELECT 'sale_order_line', true, 0,
       'source_id,order_id,order_name,product_id,product_name,product_code,qty,price_unit,cost,'
       || 'price_subtotal,source_write_date,synced_at'
UNION ALL
SELECT 'truck_arrival', true, 0, 'id,order_id,rfid_tag,license_plate,company,arrival_time,gas_type'
UNION ALL
SELECT 'webhook_error_log', true, 0, 'id,trigger_name,picking_id,error_msg,failed_at'
