WITH sides AS (
    SELECT product_id, location_id, quantity AS earlier, 0 AS later,
           source_id NOT IN (SELECT source_id FROM stock_batch) AS phantom
    FROM stored_stock
    UNION ALL SELECT product_id, location_id, 0, quantity, false FROM stock_batch
)
SELECT product_id, location_id, sum(earlier) AS old_quantity, sum(later) AS new_quantity,
       sum(later - earlier) AS delta, count(*) FILTER (phantom) AS phantom_quants,
       coalesce(sum(earlier) FILTER (phantom), 0) AS phantom_quantity
FROM sides GROUP BY ALL
