SELECT product_id, l.cost,
       CASE WHEN c.cost IS NULL THEN 'missing' WHEN c.cost = 0 THEN 'unpriced' ELSE 'priced' END
           AS cost_status,
       count(DISTINCT source_id) AS line_count
FROM line_rows l LEFT JOIN unit_costs c USING (product_id)
WHERE fetched AND fault IS NULL AND product_id != 0 GROUP BY ALL
