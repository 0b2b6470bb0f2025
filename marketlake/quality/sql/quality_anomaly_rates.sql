WITH counts (anomaly, n_rows, n_flagged) AS (
    SELECT 'long_delivery', count(*), count(*) FILTER (actual_delivery_days > 60) FROM delivered_orders
    UNION ALL SELECT 'missing_review', count(*),
        count(*) FILTER (order_id NOT IN (SELECT order_id FROM silver_reviews)) FROM delivered_orders
    UNION ALL SELECT 'missing_dimensions', count(*),
        count(*) FILTER (is_null_product_weight_g OR is_missing_dimensions) FROM products_enriched
)
SELECT
    *,
    round(10000 * n_flagged / nullif(n_rows, 0)) / 100 AS flagged_pct,
    n_rows > 0 AND if(anomaly = 'missing_review', 20 * n_flagged >= n_rows, 20 * n_flagged > n_rows) AS alert
FROM counts
