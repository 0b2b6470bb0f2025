WITH buyers AS (
    SELECT
        customer_unique_id,
        count(DISTINCT order_id) AS order_count,
        coalesce(sum(price), 0)::DOUBLE AS ordered_total,
        max(order_purchase_timestamp)::DATE AS last_purchase
    FROM silver_orders
    JOIN distinct_customers USING (customer_id)
    LEFT JOIN exact_lines USING (order_id)
    WHERE customer_unique_id IS NOT NULL AND order_status NOT IN ('canceled', 'unavailable')
    GROUP BY customer_unique_id
)
SELECT
    * EXCLUDE (last_purchase),
    (max(last_purchase) OVER () - last_purchase)::INT AS days_since_purchase,
    CASE
        WHEN order_count >= 5 THEN 'vip'
        WHEN order_count >= 2 THEN 'loyalty_offer'
        WHEN days_since_purchase < 30 THEN 'newcomer'
        WHEN days_since_purchase >= 30 THEN 'reactivation'
        ELSE 'undated'
    END AS audience
FROM buyers
