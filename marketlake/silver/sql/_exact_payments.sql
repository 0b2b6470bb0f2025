SELECT * REPLACE (payment_value::DECIMAL(18, 2) AS payment_value) FROM order_payments
