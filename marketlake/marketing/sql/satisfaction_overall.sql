SELECT
    round(100 * sum(review_score) / count(review_score))::BIGINT / 100 AS note_moyenne,
    count(review_id) AS nombre_avis,
    CASE WHEN note_moyenne < 3 THEN 'Problèmes' WHEN note_moyenne < 4 THEN 'Moyen' WHEN note_moyenne >= 4 THEN 'Bon' END
        AS niveau
FROM silver_reviews
JOIN delivered_orders USING (order_id)
