SELECT * REPLACE (
    CASE WHEN regexp_full_match(review_score, ' *[+-]?[0-9]+ *') THEN try_cast(review_score AS INT) END AS review_score
), review_score AS score_text
FROM order_reviews
