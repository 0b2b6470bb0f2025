SELECT order_id, actual_delivery_days AS delivery_delay_days FROM delivered_orders
