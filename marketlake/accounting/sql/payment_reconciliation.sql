WITH payments AS (SELECT order_id, sum(coalesce(payment_value, 0)) AS paid FROM exact_payments GROUP BY order_id)
SELECT
    order_id,
    cost::DOUBLE AS order_total,
    paid::DOUBLE AS paid_total,
    (paid - cost)::DOUBLE AS difference,
    CASE
        WHEN cost IS NULL THEN 'no_lines'
        WHEN paid IS NULL THEN 'no_payment'
        WHEN paid - cost BETWEEN -0.01 AND 0.01 THEN 'matched'
        WHEN paid > cost THEN 'overpaid'
        ELSE 'underpaid'
    END AS status
FROM silver_orders
LEFT JOIN order_costs USING (order_id)
LEFT JOIN payments USING (order_id)
