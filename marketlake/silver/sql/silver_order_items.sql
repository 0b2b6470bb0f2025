SELECT * REPLACE (coalesce(freight_value, 0) AS freight_value)
FROM order_items
WHERE order_id IS NOT NULL AND product_id IS NOT NULL
