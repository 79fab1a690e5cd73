WITH demand AS (
    SELECT product_id, sum(qty) AS qty FROM headed_lines
    WHERE confirmed AND qty > 0 AND date_order::DATE BETWEEN '2024-05-13' AND '2024-06-09'
    GROUP BY product_id
)
SELECT product_id, sum(quantity) AS on_hand, sum(reserved_quantity) AS reserved,
       on_hand - reserved AS available, count(DISTINCT location_id) AS location_count,
       coalesce(max(qty), 0) AS demand_28d, 28 * greatest(available, 0) / max(qty) AS cover_days
FROM stored_stock LEFT JOIN demand USING (product_id) WHERE product_id != 0 GROUP BY product_id
