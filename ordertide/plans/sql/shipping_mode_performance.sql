SELECT
    ship_mode AS shipping_mode,
    count(*) AS total_orders,
    round(avg(delivery_delay_days)::DECIMAL(38, 9), 1)::DOUBLE AS avg_delay_days,
    sum(is_late_delivery)::BIGINT AS late_count,
    round((100 * late_count / total_orders)::DECIMAL(38, 9), 1)::DOUBLE AS on_time_failure_pct,
    sum(sales)::DOUBLE AS total_revenue
FROM {{history_features}}
GROUP BY ship_mode
ORDER BY on_time_failure_pct DESC, shipping_mode NULLS FIRST
