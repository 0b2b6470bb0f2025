SELECT * EXCLUDE (score_text) REPLACE (
    coalesce(review_comment_title, '') AS review_comment_title,
    coalesce(review_comment_message, '') AS review_comment_message
)
FROM scored_reviews
WHERE order_id IS NOT NULL
