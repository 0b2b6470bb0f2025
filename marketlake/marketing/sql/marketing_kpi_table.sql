WITH sales AS (
    SELECT sum(chiffre_affaires::DECIMAL(38, 2))::DOUBLE AS revenue, sum(nombre_commandes) AS volume FROM top_categories
),
buyers AS (
    SELECT
        coalesce(sum(nombre_clients) FILTER (nombre_commandes = 1), 0) AS once,
        coalesce(sum(nombre_clients) FILTER (nombre_commandes > 1), 0) AS again
    FROM loyalty_by_person
),
months AS (SELECT * FROM monthly_acquisition WHERE mois_acquisition IS NOT NULL),
best_pair AS (SELECT * FROM category_affinity ORDER BY achetes_ensemble DESC, categorie_1, categorie_2 LIMIT 1),
indicators (position, categorie, indicateur, valeur, libelle) AS (
    SELECT 1, 'Satisfaction', 'Note moyenne', note_moyenne, NULL::VARCHAR FROM satisfaction_overall
    UNION ALL SELECT 2, 'Satisfaction', 'Nombre d''avis', nombre_avis, NULL FROM satisfaction_overall
    UNION ALL SELECT 3, 'Satisfaction', 'Note des livraisons dans les délais', max(note_moyenne), NULL
        FROM lateness_vs_satisfaction WHERE statut_livraison = 'Dans les délais'
    UNION ALL SELECT 4, 'Satisfaction', 'Note des livraisons en retard', max(note_moyenne), NULL
        FROM lateness_vs_satisfaction WHERE statut_livraison = 'En retard'
    UNION ALL SELECT 5, 'Chiffre d''affaires', 'Chiffre d''affaires total', revenue, NULL FROM sales
    UNION ALL SELECT 6, 'Chiffre d''affaires', 'Nombre de commandes', coalesce(volume, 0), NULL FROM sales
    UNION ALL SELECT 7, 'Chiffre d''affaires', 'Première catégorie', NULL, max(product_category_name_english)
        FROM top_categories WHERE rang = 1
    UNION ALL SELECT 8, 'Chiffre d''affaires', 'Panier moyen', revenue / volume, NULL FROM sales
    UNION ALL SELECT 9, 'Géographie', 'Premier État', NULL, max(customer_state) FROM customer_geography WHERE rang = 1
    UNION ALL SELECT 10, 'Géographie', 'Chiffre d''affaires du premier État', max(chiffre_affaires), NULL
        FROM customer_geography WHERE rang = 1
    UNION ALL SELECT 11, 'Clients', 'Nombre de fiches clients', count(*), NULL FROM distinct_customers
    UNION ALL SELECT 12, 'Clients', 'Clients à achat unique', once, NULL FROM buyers
    UNION ALL SELECT 13, 'Clients', 'Part de clients récurrents (%)', 100 * again / nullif(once + again, 0), NULL
        FROM buyers
    UNION ALL SELECT 14, 'Clients', 'Clients récurrents', again, NULL FROM buyers
    UNION ALL SELECT 15, 'Acquisition', 'Nouveaux clients du dernier mois', arg_max(nouveaux_clients, mois_acquisition),
        NULL FROM months
    UNION ALL SELECT 16, 'Acquisition', 'Nouveaux clients par mois', floor(avg(nouveaux_clients)), NULL FROM months
    UNION ALL SELECT 17, 'NPS', 'NPS moyen', avg(nps_score), NULL FROM nps_by_category
    UNION ALL SELECT 18, 'NPS', 'Catégories au-dessus de 50', count(*), NULL FROM nps_by_category WHERE nps_score > 50
    UNION ALL SELECT 19, 'NPS', 'Catégories en dessous de 0', count(*), NULL FROM nps_by_category WHERE nps_score < 0
    UNION ALL SELECT 20, 'Affinités', 'Paire la plus achetée', max(achetes_ensemble),
        max(categorie_1 || ' + ' || categorie_2) FROM best_pair
)
SELECT * FROM indicators
