SELECT event_id, status_code, reason, message FROM arrival_outcomes
