SELECT
    order_count AS nombre_commandes,
    count(*) AS nombre_clients,
    CASE WHEN order_count = 1 THEN 'Un achat' WHEN order_count <= 3 THEN '2-3 achats' ELSE '4+ achats' END AS segment
FROM persons
GROUP BY order_count
