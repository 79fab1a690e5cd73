WITH RECURSIVE locations AS (
    SELECT source_id AS id, named_location AS parent
    FROM current_rows WHERE model = 'stock.location'
), paths (node, ancestor) AS (
    SELECT id, id FROM locations
    UNION
    SELECT node, parent FROM paths JOIN locations ON id = ancestor
    WHERE parent IN (SELECT id FROM locations)
)
SELECT ancestor AS location_id,
       (SELECT count(*) - 1 FROM paths up WHERE up.node = p.ancestor)::INT AS depth,
       count(DISTINCT node) AS subtree_locations, count(s.source_id) AS quant_count,
       coalesce(sum(s.quantity), 0) AS quantity
FROM paths p LEFT JOIN stored_stock s ON s.location_id = node GROUP BY ancestor
