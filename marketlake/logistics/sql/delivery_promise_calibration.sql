WITH deliveries AS (
    SELECT
        upper(trim(customer_state)) AS customer_state,
        actual_delivery_days AS days,
        order_estimated_delivery_date::DATE - order_purchase_timestamp::DATE AS promised,
        is_late
    FROM delivered_orders
    JOIN distinct_customers USING (customer_id)
)
SELECT
    customer_state,
    count(*) AS order_count,
    round(100 * sum(promised) / order_count) / 100 AS avg_promised_days,
    round(100 * sum(days) / order_count) / 100 AS avg_delivery_days,
    round(10000 * count(*) FILTER (is_late = 0) / order_count) / 100 AS kept_pct,
    list(days ORDER BY days)[(95 * order_count + 99) // 100] AS safe_promise_days
FROM deliveries
JOIN state_regions ON state = customer_state
WHERE days >= 0 AND promised >= 0
GROUP BY customer_state
