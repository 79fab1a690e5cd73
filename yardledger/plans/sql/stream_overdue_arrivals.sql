SELECT event_id, order_id, rfid_tag, arrival_time, arrival_time + INTERVAL 4 HOUR AS deadline
FROM visit_matches
WHERE station_event_id IS NULL AND deadline < (SELECT max(logged_at) FROM station_logs)
