WITH key_values AS (
    SELECT
        table_name,
        column_name AS key_column,
        count(cell) AS n,
        count(DISTINCT cells) FILTER (cell IS NOT NULL) AS variants
    FROM source_cells
    WHERE table_name || '.' || column_name IN (
        'shop_orders.order_id', 'customers.customer_id', 'products.product_id', 'sellers.seller_id',
        'category_translation.product_category_name', 'order_reviews.review_id', 'order_reviews.order_id'
    )
    GROUP BY table_name, column_name, cell
)
SELECT
    table_name,
    key_column,
    sum(n)::BIGINT AS n_rows,
    count(*) FILTER (n > 1) AS duplicated_keys,
    n_rows - count(*) FILTER (n > 0) AS surplus_rows,
    count(*) FILTER (variants > 1) AS conflicting_keys,
    if(surplus_rows = 0, 'ok', 'failed') AS status
FROM key_values
GROUP BY table_name, key_column
