SELECT
    customer_state,
    count(*) AS total_orders,
    round(100 * sum(actual_delivery_days) / count(actual_delivery_days))::BIGINT / 100 AS avg_delivery_delay_days,
    round(10000 * sum(kept::INT) / count(*))::BIGINT / 100 AS on_time_rate_pct,
    count(*) FILTER (NOT kept) AS late_orders
FROM timed_orders
JOIN distinct_customers USING (customer_id)
GROUP BY customer_state
