SELECT
    customer_state,
    count(*) AS nombre_commandes,
    sum(price)::DOUBLE AS chiffre_affaires,
    round(100 * sum(review_score) / count(review_score))::BIGINT / 100 AS note_moyenne,
    row_number() OVER (ORDER BY sum(price) DESC NULLS LAST, customer_state NULLS LAST) AS rang
FROM wide_rows
GROUP BY customer_state
