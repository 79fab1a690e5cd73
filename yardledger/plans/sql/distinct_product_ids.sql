SELECT DISTINCT product_id FROM line_rows
WHERE fetched AND fault IS NULL AND named_product IS NOT NULL
