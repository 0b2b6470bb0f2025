SELECT
    order_id,
    sum(freight_value)::DOUBLE AS total_freight_cost,
    count(*) AS item_count,
    round(100 * sum(freight_value) / count(*))::BIGINT / 100 AS avg_freight_per_item
FROM exact_lines
GROUP BY order_id
