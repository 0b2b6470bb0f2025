SELECT
    round(sum(round(100 * ca_produits)) / count(ca_produits))::BIGINT / 100 AS ca_mensuel_moyen,
    count(month) AS nb_mois
FROM monthly_revenue
