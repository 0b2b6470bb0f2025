SELECT
    count(*) AS total_delivered,
    count(*) FILTER (missed) AS late_count,
    count(*) FILTER (NOT missed) AS on_time_count,
    round(10000 * sum(missed::INT) / count(*))::BIGINT / 100 AS late_rate_pct,
    round(10000 * sum(kept::INT) / count(*))::BIGINT / 100 AS on_time_rate_pct,
    count(*) FILTER (NOT kept AND NOT missed) AS n_missing_dates,
    count(*) FILTER (delivery_delay_days > 0) AS late_deliveries,
    count(*) FILTER (delivery_delay_days <= 0) AS on_time_deliveries,
    avg(delivery_delay_days) AS avg_delay_days,
    round(100 * sum(delivery_delay_days) / count(delivery_delay_days))::BIGINT / 100 AS avg_delay_days_when_late,
    avg(delivery_delay_days) FILTER (missed) AS avg_late_only_days,
    max(delivery_delay_days) AS max_delay_days
FROM timed_orders
