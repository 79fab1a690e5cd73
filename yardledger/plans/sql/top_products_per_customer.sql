SELECT partner_id,
       (row_number() OVER (PARTITION BY partner_id ORDER BY sum(cents) DESC, product_id))::INT
           AS position,
       product_id, sum(cents)::BIGINT AS revenue_cents, count(DISTINCT order_id) AS order_count
FROM headed_lines WHERE confirmed AND partner_id != 0 AND product_id != 0
GROUP BY partner_id, product_id QUALIFY position <= 3
