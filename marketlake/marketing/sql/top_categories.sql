SELECT
    product_category_name_english,
    sum(price)::DOUBLE AS chiffre_affaires,
    count(*) AS nombre_commandes,
    round(100 * sum(review_score) / count(review_score))::BIGINT / 100 AS note_moyenne,
    row_number() OVER (ORDER BY sum(price) DESC NULLS LAST, product_category_name_english) AS rang
FROM wide_rows
WHERE product_category_name_english IS NOT NULL
GROUP BY product_category_name_english
