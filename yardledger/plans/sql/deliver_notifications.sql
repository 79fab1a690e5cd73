SELECT event_id, order_id, picking_id, picking_id % 17 != 0 AS delivered,
       if(delivered, NULL, 'endpoint unavailable') AS error_msg
FROM station_outcomes WHERE outcome = 'notify'
