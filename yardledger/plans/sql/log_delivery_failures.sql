SELECT row_number() OVER (ORDER BY event_id) AS id, trigger_name, picking_id,
       'endpoint unavailable' AS error_msg, TIMESTAMP '2024-07-01' AS failed_at
FROM station_outcomes WHERE outcome = 'notify' AND picking_id % 17 = 0
