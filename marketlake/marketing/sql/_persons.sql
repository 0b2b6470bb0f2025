SELECT
    customer_unique_id,
    strftime(min(order_purchase_timestamp), '%Y-%m') AS mois_acquisition,
    count(*) AS order_count,
    sum(order_revenue) AS revenue
FROM order_facts
WHERE customer_unique_id IS NOT NULL
GROUP BY customer_unique_id
