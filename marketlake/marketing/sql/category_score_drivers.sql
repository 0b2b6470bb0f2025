WITH ratings AS (
    SELECT product_category_name_english, is_late, review_score
    FROM (SELECT DISTINCT order_id, product_category_name_english FROM categorised_lines)
    JOIN delivered_orders USING (order_id)
    JOIN scored_reviews USING (order_id)
    WHERE product_category_name_english IS NOT NULL AND review_score BETWEEN 1 AND 5
),
overall AS (
    SELECT
        avg(review_score) AS rating,
        avg(is_late) AS lateness,
        coalesce(avg(review_score) FILTER (is_late = 1) - avg(review_score) FILTER (is_late = 0), 0) AS penalty
    FROM ratings
)
SELECT
    product_category_name_english,
    count(*) AS review_count,
    avg(review_score) AS avg_rating,
    round(10000 * sum(is_late) / review_count) / 100 AS late_pct,
    avg_rating - rating AS rating_gap,
    (avg(is_late) - lateness) * penalty AS delivery_effect,
    rating_gap - delivery_effect AS product_effect
FROM ratings, overall
GROUP BY product_category_name_english, rating, lateness, penalty
