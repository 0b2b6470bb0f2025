SELECT * FROM silver_orders WHERE order_status = 'delivered'
