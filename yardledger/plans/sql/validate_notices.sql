SELECT event_id, received_at, order_id, if(status_code = 400, reason, NULL) AS rejection
FROM notice_outcomes JOIN notice_requests USING (event_id)
