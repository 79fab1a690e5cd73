WITH flagged AS (
    SELECT *, arrival_time > INTERVAL 4 HOUR
              + lag(arrival_time) OVER (PARTITION BY rfid_tag ORDER BY arrival_time) AS opens
    FROM arrivals
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY rfid_tag ORDER BY arrival_time) AS number
    FROM flagged
)
SELECT rfid_tag, min(arrival_time) AS session_start, max(arrival_time) AS last_arrival,
       count(*) AS arrival_count, count(DISTINCT order_id) AS order_count
FROM numbered GROUP BY rfid_tag, number
