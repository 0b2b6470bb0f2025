SELECT order_id, update_id, exported_at, order_status, segment
FROM latest_updates
LEFT JOIN status_segments USING (order_status)
