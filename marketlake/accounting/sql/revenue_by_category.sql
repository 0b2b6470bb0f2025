SELECT
    coalesce(product_category_name_english, product_category_name) AS categorie,
    sum(price)::DOUBLE AS valeur_totale,
    count(*) AS nb_items,
    round(100 * sum(price) / count(price))::BIGINT / 100 AS prix_moyen,
    round(1000000 * sum(price) / (SELECT nullif(100 * sum(price), 0) FROM exact_lines))::BIGINT / 100
        AS pourcentage_valeur
FROM categorised_lines
GROUP BY categorie
