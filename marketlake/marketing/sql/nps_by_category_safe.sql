SELECT
    product_category_name_english,
    count(*) AS nb_avis,
    round(100 * sum(review_score) / count(*))::BIGINT / 100 AS note_moyenne,
    round(1000 * (sum((review_score = 5)::INT) - sum((review_score <= 2)::INT)) / count(*))::BIGINT / 10 AS nps_score
FROM silver_reviews
JOIN delivered_orders USING (order_id)
JOIN order_categories USING (order_id)
WHERE review_score IS NOT NULL
GROUP BY product_category_name_english
HAVING count(*) >= 50
