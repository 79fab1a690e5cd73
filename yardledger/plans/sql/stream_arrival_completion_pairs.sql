SELECT event_id AS arrival_event_id, station_event_id, order_source_id, rfid_tag, arrival_time,
       station, logged_at
FROM visit_matches JOIN order_names USING (order_id) WHERE station_event_id IS NOT NULL
