SELECT
    strftime(order_purchase_timestamp, '%Y-%m') AS month,
    is_late,
    count(*) AS order_count,
    avg(floor(epoch(order_approved_at - order_purchase_timestamp))) / 86400 AS avg_approval_days,
    avg(floor(epoch(order_delivered_carrier_date - order_approved_at))) / 86400 AS avg_dispatch_days,
    avg(floor(epoch(order_delivered_customer_date - order_delivered_carrier_date))) / 86400 AS avg_transport_days
FROM delivered_orders
WHERE order_approved_at BETWEEN order_purchase_timestamp AND order_delivered_carrier_date
    AND order_delivered_carrier_date <= order_delivered_customer_date
GROUP BY month, is_late
