WITH staged AS (
    SELECT
        strftime(order_purchase_timestamp, '%Y-%m') AS month,
        CASE
            WHEN coalesce(order_status, '') NOT IN ('canceled', 'unavailable') THEN NULL
            WHEN coalesce(order_delivered_carrier_date, order_delivered_customer_date) IS NOT NULL THEN 'dispatched'
            WHEN order_approved_at IS NOT NULL THEN 'approved'
            ELSE 'placed'
        END AS lost_when,
        (SELECT sum(payment_value) FROM exact_payments AS p WHERE p.order_id = o.order_id) AS paid
    FROM silver_orders AS o
)
SELECT
    month,
    count(*) AS order_count,
    count(lost_when) AS lost_orders,
    100 * lost_orders / order_count AS lost_pct,
    count(*) FILTER (lost_when = 'placed') AS lost_before_approval,
    count(*) FILTER (lost_when = 'approved') AS lost_before_dispatch,
    count(*) FILTER (lost_when = 'dispatched') AS lost_after_dispatch,
    coalesce(sum(paid) FILTER (lost_when IS NOT NULL), 0)::DOUBLE AS paid_on_lost
FROM staged
GROUP BY month
