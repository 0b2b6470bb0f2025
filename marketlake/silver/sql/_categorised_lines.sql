SELECT l.*, product_category_name, product_category_name_english
FROM exact_lines AS l
LEFT JOIN products_enriched USING (product_id)
