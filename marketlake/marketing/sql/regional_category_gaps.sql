WITH placed AS (
    SELECT order_id, state AS customer_state
    FROM delivered_orders
    JOIN distinct_customers AS c USING (customer_id)
    JOIN state_regions ON state = upper(trim(c.customer_state))
),
bought AS (
    SELECT DISTINCT order_id, customer_state, product_category_name_english
    FROM placed
    JOIN categorised_lines USING (order_id)
    WHERE product_category_name_english IS NOT NULL
),
states AS (SELECT customer_state, count(*) AS state_orders FROM placed GROUP BY ALL),
national AS (
    SELECT product_category_name_english, count(*) / (SELECT count(*) FROM placed) AS share FROM bought GROUP BY ALL
)
SELECT
    customer_state,
    product_category_name_english,
    count(order_id) AS order_count,
    state_orders * share AS expected_orders,
    order_count / expected_orders AS penetration_index,
    expected_orders - order_count > 3 * sqrt(expected_orders) AS is_underserved
FROM (SELECT * FROM states, national)
LEFT JOIN bought USING (customer_state, product_category_name_english)
GROUP BY customer_state, product_category_name_english, state_orders, share
