SELECT order_id, product_category_name_english, coalesce(sum(price), 0) AS category_revenue
FROM categorised_lines
WHERE product_category_name_english IS NOT NULL
GROUP BY ALL
