SELECT
    strftime(order_purchase_timestamp, '%Y-%m') AS mois,
    count(*) AS nombre_commandes,
    sum(order_revenue)::DOUBLE AS chiffre_affaires,
    avg(order_score) AS note_moyenne
FROM order_facts
GROUP BY mois
