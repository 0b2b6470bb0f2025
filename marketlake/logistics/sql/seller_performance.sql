SELECT
    seller_id,
    seller_city,
    seller_state,
    count(*) AS total_orders,
    round(100 * sum(actual_delivery_days) / count(actual_delivery_days))::BIGINT / 100 AS avg_delivery_delay_days,
    round(10000 * sum(kept::INT) / count(*))::BIGINT / 100 AS on_time_rate_pct,
    count(*) FILTER (NOT kept) AS late_orders,
    sum(freight_value)::DOUBLE AS total_freight_value,
    round(100 * sum(freight_value) / count(*))::BIGINT / 100 AS avg_freight_value
FROM exact_lines
JOIN timed_orders USING (order_id)
JOIN distinct_sellers USING (seller_id)
GROUP BY seller_id, seller_city, seller_state
