SELECT *, NULL::BIGINT AS update_id FROM silver_orders WHERE order_id NOT IN (SELECT order_id FROM latest_updates)
UNION ALL
SELECT
    * EXCLUDE (update_id, exported_at),
    (order_delivered_customer_date::DATE - order_estimated_delivery_date::DATE)::INT,
    CASE WHEN order_delivered_customer_date::DATE > order_estimated_delivery_date::DATE THEN 1 ELSE 0 END,
    (order_delivered_customer_date::DATE - order_purchase_timestamp::DATE)::INT,
    update_id
FROM latest_updates
