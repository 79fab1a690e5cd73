SELECT * FROM unit_costs
WHERE product_id IN (SELECT named_product FROM line_rows WHERE fetched AND fault IS NULL)
