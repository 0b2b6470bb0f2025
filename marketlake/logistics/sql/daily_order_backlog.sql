WITH milestones (segment, placed_at, dispatched_at, delivered_at) AS (
    SELECT segment, order_purchase_timestamp, order_delivered_carrier_date, order_delivered_customer_date
    FROM silver_orders
    LEFT JOIN status_segments USING (order_status)
),
dated AS (
    SELECT
        CASE segment
            WHEN 'delivered' THEN placed_at <= dispatched_at AND dispatched_at <= delivered_at
            WHEN 'in_transit' THEN delivered_at IS NULL AND placed_at <= coalesce(dispatched_at, placed_at)
        END IS TRUE AS is_traced,
        placed_at::DATE AS placed_on,
        if(is_traced, dispatched_at::DATE, NULL) AS dispatched_on,
        if(is_traced, delivered_at::DATE, NULL) AS delivered_on
    FROM milestones
),
days (day) AS (
    SELECT unnest(generate_series(min(placed_on), max(last_day), INTERVAL 1 DAY))
    FROM (SELECT placed_on, greatest(placed_on, dispatched_on, delivered_on) AS last_day FROM dated)
    UNION
    SELECT NULL FROM dated WHERE placed_on IS NULL
)
SELECT
    day::DATE AS day,
    count(*) FILTER (placed_on IS NOT DISTINCT FROM day) AS placed,
    count(*) FILTER (placed_on IS NOT DISTINCT FROM day AND NOT is_traced) AS untraced,
    count(*) FILTER (dispatched_on = day) AS dispatched,
    count(*) FILTER (delivered_on = day) AS delivered,
    count(*) FILTER (is_traced AND placed_on <= day AND (dispatched_on <= day) IS NOT TRUE) AS awaiting_dispatch,
    count(*) FILTER (dispatched_on <= day AND (delivered_on <= day) IS NOT TRUE) AS with_carrier
FROM days, dated
GROUP BY day
