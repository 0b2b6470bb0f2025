WITH placed AS (
    SELECT * REPLACE (upper(trim(customer_state)) AS customer_state) FROM order_facts
),
ratings AS (
    SELECT customer_state, sum(review_score) AS score_sum, count(review_score) AS scored
    FROM placed
    JOIN silver_reviews USING (order_id)
    GROUP BY customer_state
),
states AS (
    SELECT
        customer_state,
        count(*) AS order_count,
        round(100 * sum(actual_delivery_days) / count(actual_delivery_days))::BIGINT / 100 AS avg_delivery_days,
        round(10000 * sum(is_late) / count(*)) / 100 AS late_rate_pct
    FROM placed
    JOIN state_regions ON state = customer_state
    GROUP BY customer_state
)
SELECT
    customer_state,
    order_count,
    round(100 * score_sum / scored)::BIGINT / 100 AS avg_rating,
    avg_delivery_days,
    late_rate_pct,
    CASE score_sum * sum(scored) OVER () >= scored * sum(score_sum) OVER ()
        WHEN true THEN if(order_count >= avg(order_count) OVER (), 'high_potential', 'underserved')
        WHEN false THEN if(order_count >= avg(order_count) OVER (), 'at_risk', 'marginal')
    END AS position
FROM states
LEFT JOIN ratings USING (customer_state)
