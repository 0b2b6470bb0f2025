WITH controls (dataset, amounts) AS (
    SELECT 'revenue_delivered', list(price) FROM revenue_lines_by_segment WHERE segment = 'delivered'
    UNION ALL SELECT 'revenue_in_transit', list(price) FROM revenue_lines_by_segment WHERE segment = 'in_transit'
    UNION ALL SELECT 'revenue_excluded', list(price) FROM revenue_lines_by_segment WHERE segment = 'excluded'
    UNION ALL SELECT 'monthly_revenue', list(ca_total) FROM monthly_revenue
    UNION ALL SELECT 'payment_breakdown', list(valeur_totale) FROM payment_breakdown
    UNION ALL SELECT 'installments_by_type', list(nb_transactions) FROM installments_by_type
    UNION ALL SELECT 'payments_by_customer_state', list(valeur_totale) FROM payments_by_customer_state
    UNION ALL SELECT 'payments_by_customer_region', list(valeur_totale) FROM payments_by_customer_region
    UNION ALL SELECT 'revenue_by_seller_state', list(valeur_totale) FROM revenue_by_seller_state
    UNION ALL SELECT 'top_sellers', list(ca_genere) FROM top_sellers
    UNION ALL SELECT 'revenue_by_category', list(valeur_totale) FROM revenue_by_category
)
SELECT
    dataset,
    coalesce(len(amounts), 0) AS row_count,
    coalesce(list_sum(amounts::DECIMAL(18, 2)[]), 0)::DOUBLE AS control_total
FROM controls
