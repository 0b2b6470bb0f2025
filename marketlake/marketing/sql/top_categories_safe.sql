SELECT
    product_category_name_english,
    sum(category_revenue)::DOUBLE AS revenue,
    count(*) AS order_count,
    avg(order_score) AS avg_rating
FROM order_categories
JOIN order_facts USING (order_id)
GROUP BY product_category_name_english
