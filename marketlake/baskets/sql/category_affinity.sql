SELECT
    a.product_category_name_english AS categorie_1,
    b.product_category_name_english AS categorie_2,
    count(*) AS achetes_ensemble
FROM order_categories AS a
JOIN order_categories AS b USING (order_id)
WHERE categorie_1 < categorie_2
GROUP BY categorie_1, categorie_2
