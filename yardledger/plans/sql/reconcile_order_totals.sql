WITH amounts AS (
    SELECT source_id AS order_id, round(amount_untaxed * 100)::BIGINT AS header, NULL AS line
    FROM stored_orders
    UNION ALL SELECT order_id, NULL, round(price_subtotal * 100)::BIGINT FROM stored_order_lines
)
SELECT order_id,
       CASE WHEN count(header) = 0 THEN 'no_header' WHEN count(line) = 0 THEN 'no_lines'
            WHEN abs(max(header) - sum(line)) > 1 THEN 'mismatch' END AS problem,
       max(header) AS header_cents, coalesce(sum(line), 0)::BIGINT AS line_cents,
       count(line) AS line_count
FROM amounts GROUP BY order_id HAVING problem IS NOT NULL
