WITH gaps AS (
    SELECT *, day - lag(day) OVER (PARTITION BY partner_id ORDER BY day) AS gap,
           max(day) OVER () AS today
    FROM (SELECT DISTINCT partner_id, date_order::DATE AS day FROM stored_orders
          WHERE state IN ('sale', 'done') AND partner_id != 0)
)
SELECT partner_id, count(*) AS order_days, max(day) AS last_day, median(gap) AS median_gap_days,
       (max(today) - max(day))::INT AS idle_days, idle_days > 2 * median_gap_days AS overdue
FROM gaps GROUP BY partner_id HAVING count(*) > 1
