WITH counts (child_table, parent_table, n_rows, n_valid) AS (
    SELECT 'order_items', 'shop_orders', count(*),
        count(*) FILTER (order_id IN (SELECT order_id FROM shop_orders)) FROM order_items
    UNION ALL SELECT 'order_items', 'products', count(*),
        count(*) FILTER (product_id IN (SELECT product_id FROM products)) FROM order_items
    UNION ALL SELECT 'order_items', 'sellers', count(*),
        count(*) FILTER (seller_id IN (SELECT seller_id FROM sellers)) FROM order_items
    UNION ALL SELECT 'shop_orders', 'customers', count(*),
        count(*) FILTER (customer_id IN (SELECT customer_id FROM customers)) FROM shop_orders
    UNION ALL SELECT 'order_payments', 'shop_orders', count(*),
        count(*) FILTER (order_id IN (SELECT order_id FROM shop_orders)) FROM order_payments
)
SELECT
    child_table,
    parent_table,
    n_rows,
    n_rows - n_valid AS n_bad,
    round(10000 * n_valid / nullif(n_rows, 0)) / 100 AS pct_valid,
    if(n_bad = 0 OR (child_table = 'order_items' AND 100 * n_bad < n_rows), 'ok', 'failed') AS status
FROM counts
