WITH measured (measure, value) AS (
    SELECT unnest(['delivery_delay_days', 'total_freight_cost', 'item_count', 'avg_freight_per_item']), NULL::DOUBLE
    UNION ALL SELECT 'delivery_delay_days', delivery_delay_days FROM delivery_delays
    UNION ALL SELECT 'total_freight_cost', total_freight_cost FROM freight_costs
    UNION ALL SELECT 'item_count', item_count FROM freight_costs
    UNION ALL SELECT 'avg_freight_per_item', avg_freight_per_item FROM freight_costs
)
SELECT
    measure,
    count(value) AS value_count,
    avg(value) AS mean_value,
    stddev_samp(value) AS stddev_value,
    min(value) AS min_value,
    max(value) AS max_value
FROM measured
GROUP BY measure
