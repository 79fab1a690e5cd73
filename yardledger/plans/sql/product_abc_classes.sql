WITH ranked AS (
    SELECT *, row_number() OVER w AS position, (sum(revenue_cents) OVER w)::BIGINT AS cumulative_cents,
           sum(revenue_cents) OVER () AS total
    FROM (SELECT product_id, sum(cents)::BIGINT AS revenue_cents FROM headed_lines
          WHERE confirmed AND product_id != 0 GROUP BY product_id HAVING sum(cents) > 0)
    WINDOW w AS (ORDER BY revenue_cents DESC, product_id)
)
SELECT * EXCLUDE (total),
       CASE WHEN 100 * (cumulative_cents - revenue_cents) < 80 * total THEN 'A'
            WHEN 100 * (cumulative_cents - revenue_cents) < 95 * total THEN 'B' ELSE 'C'
       END AS abc_class
FROM ranked
