WITH scores AS (
    SELECT is_late, round(100 * sum(review_score) / count(review_score))::BIGINT AS hundredths, count(*) AS n
    FROM wide_rows
    GROUP BY is_late
)
SELECT
    CASE WHEN is_late = 1 THEN 'En retard' ELSE 'Dans les délais' END AS statut_livraison,
    hundredths / 100 AS note_moyenne,
    n AS nombre_commandes,
    ((SELECT hundredths FROM scores WHERE is_late = 0) - (SELECT hundredths FROM scores WHERE is_late = 1)) / 100
        AS ecart_ponctualite
FROM scores
