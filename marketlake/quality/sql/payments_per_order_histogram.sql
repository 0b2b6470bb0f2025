SELECT nb_payments, count(*) AS order_count
FROM (SELECT count(*) AS nb_payments FROM order_payments GROUP BY order_id)
GROUP BY nb_payments
