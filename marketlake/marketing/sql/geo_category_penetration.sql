SELECT
    customer_state,
    product_category_name_english,
    count(*) AS nb_commandes,
    total_commandes_etat,
    round(10000 * count(*) / total_commandes_etat) / 100 AS part_de_marche_pct
FROM wide_rows
JOIN (SELECT customer_state, count(*) AS total_commandes_etat FROM wide_rows GROUP BY ALL) USING (customer_state)
WHERE product_category_name_english IS NOT NULL
GROUP BY customer_state, product_category_name_english, total_commandes_etat
