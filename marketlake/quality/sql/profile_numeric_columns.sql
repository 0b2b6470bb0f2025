WITH numbers (table_name, column_name, value) AS (
    SELECT table_name, column_name, try_cast(cell AS DOUBLE) FROM source_cells WHERE data_type IN ('INTEGER', 'DOUBLE')
    UNION ALL SELECT 'order_reviews', 'review_score', review_score FROM scored_reviews
    UNION ALL SELECT 'order_reviews', 'review_score', NULL
)
SELECT
    table_name,
    column_name,
    count(value) AS value_count,
    avg(value) AS mean_value,
    stddev_samp(value) AS stddev_value,
    min(value) AS min_value,
    max(value) AS max_value
FROM numbers
GROUP BY table_name, column_name
