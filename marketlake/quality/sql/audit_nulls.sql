WITH limits (table_name, column_name, max_pct) AS (VALUES
    ('shop_orders', 'order_id', 0),
    ('shop_orders', 'order_purchase_timestamp', 0),
    ('customers', 'customer_id', 0),
    ('products', 'product_id', 0),
    ('order_items', 'price', 0),
    ('order_reviews', 'review_score', 5),
    ('products', 'product_weight_g', 20)
)
SELECT
    table_name,
    column_name,
    count(cells) AS row_count,
    count(cells) - count(cell) AS null_count,
    round(10000 * null_count / nullif(row_count, 0)) / 100 AS null_pct,
    CASE
        WHEN max_pct IS NULL THEN NULL
        WHEN null_count = 0 OR 100 * null_count < max_pct * row_count THEN 'ok'
        ELSE 'failed'
    END AS status
FROM source_cells
LEFT JOIN limits USING (table_name, column_name)
GROUP BY table_name, column_name, max_pct
