WITH compared AS (
    SELECT *, lag(event_id) OVER w AS previous_event_id,
           (arrival_time <= lag(arrival_time) OVER w + INTERVAL 300 SECOND) IS TRUE AS repeated
    FROM arrivals
    WINDOW w AS (PARTITION BY order_id, rfid_tag, gas_type ORDER BY arrival_time, event_id)
)
SELECT event_id, order_id, rfid_tag, arrival_time, previous_event_id,
       last_value(if(repeated, NULL, event_id) IGNORE NULLS) OVER (
           PARTITION BY order_id, rfid_tag, gas_type ORDER BY arrival_time, event_id
       ) AS first_event_id
FROM compared QUALIFY repeated
