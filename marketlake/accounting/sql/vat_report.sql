WITH states AS (
    SELECT state, region IN ('Sul', 'Sudeste') AND state <> 'ES' AS is_southern FROM state_regions
),
routes AS (
    SELECT
        strftime(order_purchase_timestamp, '%Y-%m') AS month,
        origin.state AS origin_state,
        destination.state AS destination_state,
        CASE
            WHEN origin.state = destination.state THEN 18
            WHEN origin.is_southern AND NOT destination.is_southern THEN 7
            WHEN origin.state <> destination.state THEN 12
        END AS origin_pct,
        count(*) AS line_count,
        sum(coalesce(price, 0) + freight_value) AS gross
    FROM exact_lines
    JOIN delivered_orders USING (order_id)
    LEFT JOIN distinct_sellers USING (seller_id)
    LEFT JOIN distinct_customers USING (customer_id)
    LEFT JOIN states AS origin ON origin.state = upper(trim(seller_state, ' '))
    LEFT JOIN states AS destination ON destination.state = upper(trim(customer_state, ' '))
    GROUP BY ALL
),
taxed AS (
    SELECT *, round(gross * 0.18, 2) AS vat, round(gross * origin_pct * 0.01, 2) AS origin_vat FROM routes
)
SELECT
    month,
    origin_state AS seller_state,
    destination_state AS customer_state,
    CASE WHEN origin_pct IS NULL THEN 'undetermined' WHEN origin_pct = 18 THEN 'intrastate' ELSE 'interstate' END
        AS operation,
    line_count,
    gross::DOUBLE AS gross_amount,
    18::DOUBLE AS vat_rate_pct,
    vat::DOUBLE AS vat_amount,
    origin_vat::DOUBLE AS vat_origin_state,
    (vat - origin_vat)::DOUBLE AS vat_destination_state,
    (gross - vat)::DOUBLE AS net_amount
FROM taxed
