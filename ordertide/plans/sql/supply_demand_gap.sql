SELECT
    product_type AS category,
    market AS region,
    sum(sales)::DOUBLE AS total_revenue,
    sum(quantity)::BIGINT AS units_ordered,
    round(avg(delivery_delay_days)::DECIMAL(38, 9), 1)::DOUBLE AS avg_delay_days,
    round((100 * avg(is_late_delivery))::DECIMAL(38, 9), 1)::DOUBLE AS late_rate_pct,
    round(avg(stockout_risk_score)::DECIMAL(38, 11), 3)::DOUBLE AS avg_stockout_risk,
    CASE
        WHEN avg(delivery_delay_days) > 5 AND round(avg(stockout_risk_score), 11) > 0.5
            THEN 'CRITICAL — Intervene Now'
        WHEN avg(delivery_delay_days) > 3 OR round(avg(stockout_risk_score), 11) > 0.5
            THEN 'WARNING — Monitor Closely'
        ELSE 'STABLE'
    END AS supply_demand_status
FROM {{history_features}}
GROUP BY product_type, market
ORDER BY avg_stockout_risk DESC, avg_delay_days DESC, category NULLS FIRST, region NULLS FIRST
