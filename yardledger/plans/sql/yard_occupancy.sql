WITH stays AS (
    SELECT event_id, arrival_time, coalesce(completed_at, arrival_time + INTERVAL 4 HOUR) AS leaves
    FROM visits
), crowds AS (
    SELECT a.event_id, a.arrival_time, count(b.event_id) AS present
    FROM stays a LEFT JOIN stays b ON b.arrival_time <= a.arrival_time AND a.arrival_time < b.leaves
    GROUP BY ALL
)
SELECT arrival_time::DATE AS visit_day, count(*) AS visit_count, max(present) AS peak_visits,
       first(arrival_time ORDER BY present DESC, arrival_time) AS peak_at
FROM crowds GROUP BY visit_day
