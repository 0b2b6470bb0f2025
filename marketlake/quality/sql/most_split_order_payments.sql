SELECT *
FROM order_payments
WHERE order_id = (
    SELECT order_id FROM order_payments WHERE order_id IS NOT NULL GROUP BY ALL ORDER BY count(*) DESC, order_id LIMIT 1
)
