SELECT
    strftime(order_purchase_timestamp, '%Y-%m') AS mois,
    count(*) AS nombre_commandes,
    sum(price)::DOUBLE AS chiffre_affaires,
    round(100 * sum(review_score) / count(review_score))::BIGINT / 100 AS note_moyenne
FROM wide_rows
GROUP BY mois
