SELECT date_trunc('hour', arrival_time) AS hour_start, gas_type, count(*) AS arrival_count,
       min(arrival_time) AS first_arrival, max(arrival_time) AS last_arrival
FROM arrivals GROUP BY ALL
