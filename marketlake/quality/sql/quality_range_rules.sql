WITH counts (rule_name, n_rows, n_valid) AS (
    SELECT 'price', count(price), count(*) FILTER (price > 0 AND price < 10000) FROM order_items
    UNION ALL SELECT 'freight_value', count(freight_value),
        count(*) FILTER (freight_value >= 0 AND freight_value < 500) FROM order_items
    UNION ALL SELECT 'payment_value', count(payment_value), count(*) FILTER (payment_value > 0) FROM order_payments
    UNION ALL SELECT 'product_weight_g', count(product_weight_g),
        count(*) FILTER (product_weight_g > 0 AND product_weight_g < 150000) FROM products
    UNION ALL SELECT 'review_score', count(score_text),
        count(*) FILTER (review_score BETWEEN 1 AND 5) FROM scored_reviews
    UNION ALL SELECT 'coordinates', count(geolocation_lat + geolocation_lng),
        (SELECT count(*) FROM usable_points) FROM geolocation
    UNION ALL SELECT 'purchase_before_delivery', count(order_purchase_timestamp < order_delivered_customer_date),
        count(*) FILTER (order_purchase_timestamp < order_delivered_customer_date) FROM shop_orders
)
SELECT
    rule_name,
    n_rows,
    n_rows - n_valid AS n_bad,
    round(10000 * n_valid / nullif(n_rows, 0)) / 100 AS pct_valid,
    if(n_bad = 0 OR (rule_name <> 'review_score' AND 100 * n_bad < n_rows), 'ok', 'failed') AS status
FROM counts
