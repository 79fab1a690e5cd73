SELECT product_id, count(*) AS line_count, b.cost AS new_cost,
       round(sum(s.qty * s.cost), 6) AS old_value, round(sum(s.qty * b.cost), 6) AS new_value
FROM stored_order_lines s JOIN line_batch b USING (source_id, product_id)
WHERE s.cost != b.cost GROUP BY ALL
