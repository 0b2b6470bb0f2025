SELECT
    product_category_name_english,
    count(review_id) AS nb_avis,
    round(100 * sum(review_score) / count(*))::BIGINT / 100 AS note_moyenne,
    round(1000 * (sum((review_score = 5)::INT) - sum((review_score <= 2)::INT)) / count(review_id))::BIGINT / 10
        AS nps_score,
    CASE WHEN nps_score < 0 THEN 'Critique' WHEN nps_score < 50 THEN 'Bon' ELSE 'Excellent' END AS niveau
FROM wide_rows
WHERE review_score IS NOT NULL AND product_category_name_english IS NOT NULL
GROUP BY product_category_name_english
HAVING count(review_id) >= 50
