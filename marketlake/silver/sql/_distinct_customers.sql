SELECT DISTINCT * FROM customers
