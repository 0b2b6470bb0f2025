SELECT
    order_id,
    coalesce(order_status = 'delivered', false) AS is_delivered,
    strftime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') AS purchased_at,
    cost::DOUBLE AS order_total,
    actual_delivery_days AS delivery_days,
    coalesce(actual_delivery_days > 60, false) AS is_long_delivery,
    order_approved_at IS NULL AS is_null_order_approved_at,
    order_delivered_customer_date IS NULL AS is_null_order_delivered_customer_date
FROM silver_orders
LEFT JOIN order_costs USING (order_id)
