WITH owners (rule_name, table_name) AS (VALUES
    ('price', 'order_items'),
    ('freight_value', 'order_items'),
    ('payment_value', 'order_payments'),
    ('product_weight_g', 'products'),
    ('review_score', 'order_reviews'),
    ('coordinates', 'geolocation'),
    ('purchase_before_delivery', 'shop_orders'),
    ('long_delivery', 'shop_orders'),
    ('missing_review', 'shop_orders'),
    ('missing_dimensions', 'products')
),
verdicts (dimension, table_name, rule_name, n_rows, n_bad, status) AS (
    SELECT 'completeness', table_name, column_name, row_count, null_count, status
    FROM audit_nulls WHERE status IS NOT NULL
    UNION ALL SELECT 'uniqueness', table_name, key_column, n_rows, surplus_rows, status FROM quality_key_uniqueness
    UNION ALL SELECT 'validity', table_name, column_name, n_rows, n_bad, status FROM quality_code_rules
    UNION ALL SELECT 'range', table_name, rule_name, n_rows, n_bad, status
    FROM quality_range_rules JOIN owners USING (rule_name)
    UNION ALL SELECT 'integrity', child_table, parent_table, n_rows, n_bad, status FROM quality_referential_integrity
    UNION ALL SELECT 'anomaly', table_name, anomaly, n_rows, n_flagged, if(alert, 'failed', 'ok')
    FROM quality_anomaly_rates JOIN owners ON rule_name = anomaly
)
SELECT *, round(10000 * (n_rows - n_bad) / nullif(n_rows, 0)) / 100 AS pct_valid FROM verdicts
