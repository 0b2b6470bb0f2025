WITH versions AS (
    SELECT 'before' AS side, order_id, order_status, order_purchase_timestamp FROM silver_orders
    UNION ALL
    SELECT 'after', order_id, order_status, order_purchase_timestamp FROM orders_upsert
),
bookings AS (
    SELECT
        order_id,
        strftime(order_purchase_timestamp, '%Y-%m') AS month,
        segment,
        bool_or(side = 'before') AS was_booked,
        bool_or(side = 'after') AS is_booked
    FROM versions
    JOIN status_segments USING (order_status)
    GROUP BY ALL
)
SELECT
    month,
    segment,
    coalesce(sum(price) FILTER (was_booked), 0)::DOUBLE AS opening_revenue,
    coalesce(sum(price) FILTER (NOT was_booked), 0)::DOUBLE AS moved_in,
    coalesce(sum(price) FILTER (NOT is_booked), 0)::DOUBLE AS moved_out,
    coalesce(sum(price) FILTER (is_booked), 0)::DOUBLE AS closing_revenue
FROM bookings
JOIN exact_lines USING (order_id)
GROUP BY month, segment
