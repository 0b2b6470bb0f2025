SELECT
    order_id,
    count(*) AS line_count,
    count(DISTINCT order_item_id) AS distinct_numbers,
    min(order_item_id) AS min_number,
    max(order_item_id) AS max_number
FROM order_items
WHERE order_id IS NOT NULL
GROUP BY order_id
HAVING list_sort(list(coalesce(order_item_id, 0))) <> generate_series(1, count(*))
