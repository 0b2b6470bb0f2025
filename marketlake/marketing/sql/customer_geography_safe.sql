SELECT
    level,
    customer_state,
    CASE WHEN level = 'city' THEN customer_city END AS customer_city,
    sum(order_revenue)::DOUBLE AS revenue,
    count(*) AS order_count,
    avg(order_score) AS avg_rating
FROM (SELECT *, unnest(['state', 'city']) AS level FROM order_facts)
GROUP BY 1, 2, 3
