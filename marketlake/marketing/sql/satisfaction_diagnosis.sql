WITH levels (level, customer_state, mois, nombre_commandes, note_moyenne, volume_before, score_before) AS (
    SELECT 'state', customer_state, NULL, nombre_commandes, note_moyenne, NULL, NULL FROM customer_geography
    UNION ALL
    SELECT 'month', NULL, m.mois, m.nombre_commandes, m.note_moyenne, earlier.nombre_commandes, earlier.note_moyenne
    FROM monthly_evolution AS m
    ASOF LEFT JOIN monthly_evolution AS earlier ON m.mois > earlier.mois
)
SELECT
    * EXCLUDE (volume_before, score_before),
    CASE WHEN note_moyenne < 3 THEN 'Problèmes' WHEN note_moyenne < 4 THEN 'Moyen' WHEN note_moyenne >= 4 THEN 'Bon' END
        AS niveau,
    CASE
        WHEN nombre_commandes = volume_before THEN 'flat'
        WHEN note_moyenne < score_before AND nombre_commandes < volume_before THEN 'product_or_service_problem'
        WHEN note_moyenne < score_before THEN 'growth_strain'
        WHEN nombre_commandes < volume_before THEN 'decline'
        WHEN nombre_commandes > volume_before THEN 'growth'
    END AS diagnosis
FROM levels
