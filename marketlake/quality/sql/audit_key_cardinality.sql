SELECT table_name, column_name AS key_column, count(DISTINCT cell) AS distinct_count
FROM source_cells
WHERE column_name IN ('order_id', 'product_id', 'seller_id', 'customer_id')
GROUP BY table_name, column_name
