WITH purchases AS (
    SELECT *, (mois_acquisition || '-01')::DATE AS first_month
    FROM order_facts
    JOIN persons USING (customer_unique_id)
    WHERE order_purchase_timestamp IS NOT NULL
),
cells AS (
    SELECT
        mois_acquisition,
        unnest(range(date_diff('month', first_month, (SELECT max(order_purchase_timestamp) FROM purchases)) + 1))::INT
            AS months_since
    FROM (SELECT DISTINCT mois_acquisition, first_month FROM purchases)
)
SELECT
    c.*,
    count(DISTINCT customer_unique_id) AS active_customers,
    round(10000 * active_customers / any_value(cohort_size)) / 100 AS active_pct
FROM cells AS c
JOIN cohort_retention_value USING (mois_acquisition)
LEFT JOIN purchases AS p
    ON p.mois_acquisition = c.mois_acquisition
    AND date_diff('month', first_month, order_purchase_timestamp) = months_since
GROUP BY c.mois_acquisition, months_since
