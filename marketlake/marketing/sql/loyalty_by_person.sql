SELECT nombre_commandes, count(*) AS nombre_clients
FROM (
    SELECT count(*) AS nombre_commandes FROM wide_rows WHERE customer_unique_id IS NOT NULL GROUP BY customer_unique_id
)
GROUP BY nombre_commandes
