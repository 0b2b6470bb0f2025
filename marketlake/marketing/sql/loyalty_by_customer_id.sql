SELECT nombre_commandes, count(*) AS nombre_clients
FROM (SELECT count(*) AS nombre_commandes FROM delivered_orders GROUP BY customer_id)
GROUP BY nombre_commandes
