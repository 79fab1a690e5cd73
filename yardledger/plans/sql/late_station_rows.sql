SELECT event_id, station, logged_at,
       max(logged_at) OVER (PARTITION BY station ORDER BY event_id) AS newest_before,
       date_sub('second', logged_at, newest_before) AS late_seconds
FROM station_rows QUALIFY newest_before > logged_at + INTERVAL 10 MINUTE
