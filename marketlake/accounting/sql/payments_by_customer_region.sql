SELECT r.region, sum(basket)::DOUBLE AS valeur_totale, count(*) AS nb_commandes
FROM paid_orders
JOIN distinct_customers USING (customer_id)
LEFT JOIN state_regions AS r ON state = customer_state
GROUP BY r.region
