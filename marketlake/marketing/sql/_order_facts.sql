SELECT
    o.*,
    customer_unique_id,
    customer_state,
    customer_city,
    (SELECT coalesce(sum(price), 0) FROM exact_lines AS l WHERE l.order_id = o.order_id) AS order_revenue,
    (SELECT avg(review_score) FROM silver_reviews AS r WHERE r.order_id = o.order_id) AS order_score
FROM delivered_orders AS o
LEFT JOIN distinct_customers USING (customer_id)
