SELECT
    customer_unique_id,
    revenue::DOUBLE AS revenue_total,
    order_count,
    round(100 * revenue / order_count)::BIGINT / 100 AS avg_order_value
FROM persons
