SELECT
    *,
    coalesce(order_delivered_customer_date <= order_estimated_delivery_date, false) AS kept,
    coalesce(order_delivered_customer_date > order_estimated_delivery_date, false) AS missed
FROM delivered_orders
