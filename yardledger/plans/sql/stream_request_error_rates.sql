WITH verdicts AS (
    SELECT endpoint, received_at, reason != 'ok' AS rejected FROM arrival_outcomes
    UNION ALL
    SELECT endpoint, received_at, order_id IS NULL FROM request_fields WHERE endpoint = 'notice'
)
SELECT endpoint, time_bucket(INTERVAL 15 MINUTE, received_at) - to_minutes(back) AS window_start,
       count(*) AS request_count, count(*) FILTER (rejected) AS rejected_count,
       avg(rejected::INT) AS rejected_share
FROM verdicts, range(0, 60, 15) r (back) GROUP BY ALL
