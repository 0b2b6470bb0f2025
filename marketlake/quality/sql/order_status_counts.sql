SELECT order_status, segment, count(*) AS order_count
FROM silver_orders
LEFT JOIN status_segments USING (order_status)
GROUP BY order_status, segment
