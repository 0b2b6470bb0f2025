WITH shipments AS (
    SELECT seller_id, order_id, is_late = 1 AS came_late, bool_and(order_delivered_carrier_date > shipping_limit_date)
        AS left_late
    FROM exact_lines
    JOIN delivered_orders USING (order_id)
    GROUP BY ALL
)
SELECT
    seller_id,
    count(*) AS shipment_count,
    count(*) FILTER (left_late) AS late_dispatches,
    round(10000 * late_dispatches / shipment_count) / 100 AS late_dispatch_pct,
    count(*) FILTER (came_late) AS late_deliveries,
    count(*) FILTER (came_late AND left_late) AS late_after_late_dispatch
FROM shipments
WHERE seller_id IS NOT NULL AND left_late IS NOT NULL
GROUP BY seller_id
