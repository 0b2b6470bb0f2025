WITH kept AS (
    SELECT order_id, product_category_name_english, sum(price) AS price
    FROM categorised_lines
    WHERE product_category_name_english IS NOT NULL
        AND price <= (SELECT cut FROM price_cut)
        AND order_id IN (SELECT order_id FROM silver_reviews)
    GROUP BY order_id, product_category_name_english
)
SELECT
    product_category_name_english,
    sum(price)::DOUBLE AS revenue,
    count(*) AS order_count,
    avg(order_score) AS avg_rating
FROM kept
JOIN order_facts USING (order_id)
GROUP BY product_category_name_english
