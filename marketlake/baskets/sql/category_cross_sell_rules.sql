WITH members AS (
    SELECT
        order_id,
        product_category_name_english AS name,
        count(*) OVER (PARTITION BY name) AS baskets,
        count(DISTINCT order_id) OVER () AS all_baskets
    FROM order_categories
)
SELECT
    a.name AS category,
    b.name AS suggested_category,
    count(*) AS basket_count,
    basket_count / any_value(a.baskets) AS confidence,
    confidence / any_value(b.baskets / b.all_baskets) AS lift,
    basket_count >= 5 AS has_enough_baskets
FROM members AS a
JOIN members AS b ON a.order_id = b.order_id AND a.name <> b.name
GROUP BY a.name, b.name
