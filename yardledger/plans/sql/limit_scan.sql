SELECT row_limit, seq, row_number() OVER (PARTITION BY row_limit ORDER BY source_id, seq) AS position,
       source_id, name, state
FROM order_rows, (VALUES (100), (0)) limits (row_limit)
WHERE fetched AND fault IS NULL
QUALIFY row_limit = 0 OR position <= row_limit
