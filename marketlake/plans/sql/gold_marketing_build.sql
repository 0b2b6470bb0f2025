WITH controls (dataset, row_count, total) AS (
    SELECT 'satisfaction_globale', count(*), sum(nombre_avis) FROM satisfaction_overall
    UNION ALL SELECT 'retard_satisfaction', count(*), sum(nombre_commandes) FROM lateness_vs_satisfaction
    UNION ALL SELECT 'top_categories', count(*), sum(nombre_commandes) FROM top_categories
    UNION ALL SELECT 'geo_clients', count(*), sum(nombre_commandes) FROM customer_geography
    UNION ALL SELECT 'evolution_mensuelle', count(*), sum(nombre_commandes) FROM monthly_evolution
    UNION ALL SELECT 'fidelite_clients', count(*), sum(nombre_clients) FROM loyalty_by_person
    UNION ALL SELECT 'acquisition_mensuelle', count(*), sum(nouveaux_clients) FROM monthly_acquisition
    UNION ALL SELECT 'nps_par_categorie', count(*), sum(nb_avis) FROM nps_by_category
    UNION ALL SELECT 'saisonnalite_categories', count(*), sum(nb_commandes) FROM category_seasonality
    UNION ALL SELECT 'penetration_geo_categorie', count(*), sum(nb_commandes) FROM geo_category_penetration
    UNION ALL SELECT 'affinite_produit', count(*), sum(achetes_ensemble) FROM category_affinity
)
SELECT dataset, row_count, coalesce(total, 0)::BIGINT AS control_total FROM controls
