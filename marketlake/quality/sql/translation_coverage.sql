SELECT
    product_category_name,
    t.product_category_name_english,
    count(product_id) AS product_count,
    CASE
        WHEN t.product_category_name_english IS NULL THEN 'missing'
        WHEN count(product_id) = 0 THEN 'unused'
        ELSE 'translated'
    END AS status
FROM products_enriched
FULL JOIN category_translation AS t USING (product_category_name)
GROUP BY product_category_name, t.product_category_name_english
