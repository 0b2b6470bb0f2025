SELECT order_id, sum(coalesce(price, 0) + freight_value) AS cost FROM exact_lines GROUP BY order_id
