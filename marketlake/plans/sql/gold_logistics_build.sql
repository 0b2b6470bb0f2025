WITH controls (dataset, amounts) AS (
    SELECT 'delivery_delays', list(delivery_delay_days) FROM delivery_delays
    UNION ALL SELECT 'performance_by_state', list(late_orders) FROM performance_by_state
    UNION ALL SELECT 'freight_costs', list(total_freight_cost) FROM freight_costs
    UNION ALL SELECT 'seller_performance', list(total_freight_value) FROM seller_performance
)
SELECT
    dataset,
    coalesce(len(amounts), 0) AS row_count,
    coalesce(list_sum(amounts::DECIMAL(18, 2)[]), 0)::DOUBLE AS control_total
FROM controls
