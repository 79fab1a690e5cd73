SELECT endpoint, event_id, received_at, body_fault FROM request_rows
