WITH RECURSIVE population AS (SELECT count(DISTINCT order_id) AS baskets FROM order_categories),
held (order_id, names) AS (
    SELECT order_id, [product_category_name_english] FROM order_categories
    UNION ALL
    SELECT order_id, list_append(names, product_category_name_english)
    FROM held
    JOIN order_categories USING (order_id)
    WHERE product_category_name_english > names[-1]
    QUALIFY count(*) OVER (PARTITION BY names, product_category_name_english)
        >= (SELECT greatest(5, (baskets + 999) // 1000) FROM population)
)
SELECT
    array_to_string(names, ' + ') AS bundle,
    len(names)::INT AS bundle_size,
    count(*) AS basket_count,
    count(*) / (SELECT baskets FROM population) AS support
FROM held
WHERE len(names) >= 2
GROUP BY names
