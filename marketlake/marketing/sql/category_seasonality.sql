WITH largest AS (
    SELECT product_category_name_english AS name
    FROM wide_rows
    GROUP BY name
    ORDER BY count(*) DESC, name NULLS LAST
    LIMIT 5
)
SELECT
    product_category_name_english,
    month(order_purchase_timestamp)::INT AS mois,
    count(*) AS nb_commandes,
    name IS NOT NULL AS is_top5
FROM wide_rows
LEFT JOIN largest ON name = product_category_name_english
WHERE product_category_name_english IS NOT NULL
GROUP BY ALL
