SELECT name, count(*) AS order_count,
       count(DISTINCT picking_id) FILTER (picking_id != 0) AS picking_count,
       min(source_id) AS chosen_source_id, arg_min(picking_id, source_id) AS chosen_picking_id,
       (SELECT count(*) FROM station_rows WHERE order_id = name) AS station_rows
FROM stored_orders GROUP BY name HAVING count(*) > 1
