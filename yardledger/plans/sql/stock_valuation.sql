SELECT location_id, count(*) AS quant_count, count(*) FILTER (unit_cost = 0) AS uncosted_quants,
       round(sum(q.quantity), 6) AS quantity, round(sum(q.quantity * unit_cost), 6) AS stock_value,
       round(sum(reserved_quantity * unit_cost), 6) AS reserved_value
FROM (SELECT *, coalesce(c.cost, 0) AS unit_cost
      FROM stock_batch LEFT JOIN unit_costs c ON c.product_id = named_product) q
GROUP BY location_id
