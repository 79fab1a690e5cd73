-- Tries every single edit with every character that occurs in a stored name.
WITH unknown_names AS (
    SELECT order_id, count(*) AS row_count FROM station_rows ANTI JOIN order_names USING (order_id)
    WHERE order_id != '' GROUP BY order_id
), alphabet AS (
    SELECT unnest(string_split(name, '')) AS letter FROM stored_orders UNION SELECT ''
), edits AS (
    SELECT order_id, left(order_id, cut) || letter || substr(order_id, cut + 1 + dropped) AS name
    FROM (SELECT order_id, unnest(range(length(order_id) + 1)) AS cut FROM unknown_names),
         alphabet, range(2) d (dropped)
), candidates AS (
    SELECT DISTINCT * FROM edits SEMI JOIN stored_orders USING (name) WHERE name != ''
)
SELECT order_id, row_count AS station_rows, count(name) AS candidate_count,
       if(count(name) = 1, min(name), NULL) AS suggested_name
FROM unknown_names LEFT JOIN candidates USING (order_id) GROUP BY ALL
