SELECT
    product_type AS category,
    count(*) AS total_orders,
    sum(sales)::DOUBLE AS total_revenue,
    round(avg(stockout_risk_score)::DECIMAL(38, 11), 3)::DOUBLE AS avg_stockout_risk,
    count(*) FILTER (stockout_risk_score > 0.5) AS high_risk_orders,
    round((100 * high_risk_orders / total_orders)::DECIMAL(38, 9), 1)::DOUBLE AS high_risk_pct
FROM {{history_features}}
GROUP BY product_type
ORDER BY avg_stockout_risk DESC, category NULLS FIRST
