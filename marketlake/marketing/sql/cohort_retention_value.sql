SELECT
    mois_acquisition,
    count(*) AS cohort_size,
    count(*) FILTER (order_count >= 2) AS repeat_customers,
    round(10000 * repeat_customers / cohort_size) / 100 AS retention_pct,
    sum(revenue)::DOUBLE AS revenue_total,
    round(100 * sum(revenue) / cohort_size)::BIGINT / 100 AS lifetime_value
FROM persons
GROUP BY mois_acquisition
