SELECT segment, l.*, customer_id, order_purchase_timestamp
FROM silver_order_items AS l
JOIN silver_orders USING (order_id)
JOIN status_segments USING (order_status)
