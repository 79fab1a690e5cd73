WITH seen AS (
    FROM completion_events UNION ALL SELECT 'arrival', event_id, order_id, arrival_time FROM arrivals
)
SELECT source_id, name,
       count(*) FILTER (feed = 'arrival') AS arrival_count,
       count(*) FILTER (feed = 'station') AS station_count,
       count(*) FILTER (feed = 'notice') AS notice_count,
       min(event_time) FILTER (feed = 'arrival') AS first_arrival,
       min(event_time) FILTER (feed = 'station') AS first_station,
       min(event_time) FILTER (feed = 'notice') AS first_notice,
       CASE WHEN notice_count > 0 THEN 'notified' WHEN station_count > 0 THEN 'loaded'
            WHEN arrival_count > 0 THEN 'arrived' ELSE 'waiting' END AS stage
FROM stored_orders
LEFT JOIN (seen JOIN order_names USING (order_id)) ON order_source_id = source_id
GROUP BY source_id, name
