SELECT
    market AS region,
    count(*) AS total_shipments,
    round(avg(delivery_delay_days)::DECIMAL(38, 9), 1)::DOUBLE AS avg_delay_days,
    max(delivery_delay_days) AS max_delay_days,
    sum(is_late_delivery)::BIGINT AS late_deliveries,
    round((100 * avg(is_late_delivery))::DECIMAL(38, 9), 1)::DOUBLE AS late_delivery_rate_pct,
    sum(sales)::DOUBLE AS revenue_at_risk
FROM {{history_features}}
GROUP BY market
ORDER BY late_delivery_rate_pct DESC, region NULLS FIRST
