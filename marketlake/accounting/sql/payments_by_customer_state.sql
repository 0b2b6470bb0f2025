SELECT
    customer_state,
    sum(basket)::DOUBLE AS valeur_totale,
    count(*) AS nb_commandes,
    round(100 * sum(basket) / count(basket))::BIGINT / 100 AS panier_moyen,
    round(1000000 * sum(basket) / (SELECT nullif(100 * sum(basket), 0) FROM paid_orders))::BIGINT / 100
        AS pourcentage_valeur
FROM paid_orders
JOIN distinct_customers USING (customer_id)
GROUP BY customer_state
