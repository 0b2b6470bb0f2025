SELECT
    file_id,
    fields[1] AS review_id,
    fields[2] AS order_id,
    fields[3] AS review_score,
    fields[4] AS review_comment_title,
    fields[5] AS review_comment_message,
    (max(cell) FILTER (is_readable AND column_name = 'review_creation_date'))::TIMESTAMP AS review_creation_date,
    (max(cell) FILTER (is_readable AND column_name = 'review_answer_timestamp'))::TIMESTAMP AS review_answer_timestamp,
    len(fields) <> 7 OR count(*) FILTER (NOT is_readable) > 0 AS is_malformed
FROM csv_cells
WHERE dataset = 'order_reviews'
GROUP BY record_id, file_id, fields
