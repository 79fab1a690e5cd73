SELECT event_id, station, if(is_off, 'skipped', outcome) AS outcome,
       if(is_off, NULL, picking_id) AS picking_id
FROM (SELECT *, (station = 'S3a' AND logged_at::DATE BETWEEN '2024-03-01' AND '2024-03-14')
             OR (station = 'S3b' AND logged_at::DATE BETWEEN '2024-03-10' AND '2024-03-31') AS is_off
      FROM station_outcomes)
