SELECT
    strftime(review_answer_timestamp, '%Y-%m') AS mois,
    count(*) AS nb_avis,
    round(100 * sum(review_score) / count(*))::BIGINT / 100 AS note_moyenne,
    CASE WHEN note_moyenne < 3 THEN 'Problèmes' WHEN note_moyenne < 4 THEN 'Moyen' ELSE 'Bon' END AS niveau
FROM silver_reviews
JOIN delivered_orders USING (order_id)
WHERE review_score IS NOT NULL AND review_answer_timestamp IS NOT NULL
GROUP BY mois
