WITH worded AS (
    SELECT
        product_category_name_english,
        review_score <= 2 AS is_bad,
        lower(review_comment_title || ' ' || review_comment_message) AS comment,
        list_distinct(regexp_extract_all(comment, '[\pL\pM]+')) AS words
    FROM silver_reviews
    JOIN order_categories USING (order_id)
    WHERE review_score BETWEEN 1 AND 5 AND len(words) > 0
),
shares AS (SELECT product_category_name_english, avg(is_bad::INT) AS usual_share FROM worded GROUP BY ALL)
SELECT
    product_category_name_english,
    word,
    count(*) AS review_count,
    count(*) FILTER (is_bad) AS bad_count,
    bad_count / review_count / any_value(usual_share) AS lift,
    review_count >= 50 AS has_enough_reviews
FROM (SELECT *, unnest(words) AS word FROM worded)
JOIN shares USING (product_category_name_english)
GROUP BY product_category_name_english, word
HAVING bad_count > 0
