SELECT
    CASE WHEN is_late = 1 THEN 'En retard' ELSE 'Dans les délais' END AS statut_livraison,
    avg(order_score) AS note_moyenne,
    count(*) AS nombre_commandes,
    count(*) - count(order_delivered_customer_date) AS n_no_delivery_date
FROM order_facts
GROUP BY is_late
