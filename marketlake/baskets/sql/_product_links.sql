SELECT a.product_id, b.product_id AS partner_id, count(*) AS shared
FROM basket_products AS a
JOIN basket_products AS b USING (order_id)
WHERE a.product_id <> b.product_id
GROUP BY a.product_id, b.product_id
HAVING count(*) >= 2
