WITH sold AS (SELECT * FROM order_categories JOIN delivered_orders USING (order_id)),
largest AS (SELECT product_category_name_english AS name FROM sold GROUP BY name ORDER BY count(*) DESC, name LIMIT 5)
SELECT
    product_category_name_english,
    month(order_purchase_timestamp)::INT AS mois,
    count(*) AS nb_commandes,
    name IS NOT NULL AS is_top5
FROM sold
LEFT JOIN largest ON name = product_category_name_english
GROUP BY ALL
