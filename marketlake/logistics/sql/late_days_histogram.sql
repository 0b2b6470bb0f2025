SELECT delivery_delay_days AS delay_days, count(*) AS order_count FROM timed_orders WHERE missed GROUP BY ALL
