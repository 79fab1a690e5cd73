SELECT event_id, order_id, picking_id,
       CASE WHEN picking_id % 34 = 0 THEN 3 WHEN picking_id % 17 = 0 THEN 2 ELSE 1 END AS attempts,
       picking_id % 68 != 0 AS delivered, if(delivered, NULL, 'endpoint unavailable') AS error_msg
FROM station_outcomes WHERE outcome = 'notify'
