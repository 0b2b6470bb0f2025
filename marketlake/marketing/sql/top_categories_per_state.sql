SELECT
    customer_state,
    row_number() OVER (PARTITION BY customer_state ORDER BY nb_commandes DESC, product_category_name_english) AS rang,
    * EXCLUDE (customer_state)
FROM geo_category_penetration
WHERE customer_state IN (SELECT customer_state FROM customer_geography WHERE rang <= 8)
QUALIFY rang <= 10
