WITH corrected AS (
    SELECT * FROM tax_rates QUALIFY rate_id = max(rate_id) OVER (PARTITION BY seller_state, customer_state, valid_from)
),
sales AS (
    SELECT
        order_purchase_timestamp AS bought_at,
        origin.state AS seller_state,
        destination.state AS customer_state,
        coalesce(price, 0) + freight_value AS paid
    FROM exact_lines
    JOIN delivered_orders USING (order_id)
    LEFT JOIN distinct_sellers AS s USING (seller_id)
    LEFT JOIN distinct_customers AS c USING (customer_id)
    LEFT JOIN state_regions AS origin ON origin.state = upper(trim(s.seller_state, ' '))
    LEFT JOIN state_regions AS destination ON destination.state = upper(trim(c.customer_state, ' '))
),
taxed AS (
    SELECT
        strftime(bought_at, '%Y-%m') AS month,
        s.seller_state,
        s.customer_state,
        rate_id,
        rate_bp,
        count(*) AS line_count,
        sum(paid) AS gross,
        round(sum(paid * rate_bp) * 0.0001, 2) AS vat,
        round(sum(paid * seller_state_bp) * 0.0001, 2) AS origin_vat
    FROM sales AS s
    ASOF LEFT JOIN corrected AS r
        ON r.seller_state = s.seller_state AND r.customer_state = s.customer_state AND r.valid_from <= s.bought_at
    GROUP BY ALL
)
SELECT
    month,
    seller_state,
    customer_state,
    CASE seller_state = customer_state WHEN true THEN 'intrastate' WHEN false THEN 'interstate' ELSE 'undetermined' END
        AS operation,
    line_count,
    gross::DOUBLE AS gross_amount,
    rate_bp / 100 AS vat_rate_pct,
    vat::DOUBLE AS vat_amount,
    origin_vat::DOUBLE AS vat_origin_state,
    (vat - origin_vat)::DOUBLE AS vat_destination_state,
    (gross - vat)::DOUBLE AS net_amount,
    rate_id
FROM taxed
