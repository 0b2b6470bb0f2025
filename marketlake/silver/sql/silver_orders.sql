SELECT DISTINCT
    *,
    (order_delivered_customer_date::DATE - order_estimated_delivery_date::DATE)::INT AS delivery_delay_days,
    CASE WHEN order_delivered_customer_date::DATE > order_estimated_delivery_date::DATE THEN 1 ELSE 0 END AS is_late,
    (order_delivered_customer_date::DATE - order_purchase_timestamp::DATE)::INT AS actual_delivery_days
FROM shop_orders
WHERE order_id IS NOT NULL AND customer_id IS NOT NULL
