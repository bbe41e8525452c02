SELECT
    sku_id,
    count(*) AS line_count,
    count(*) FILTER (stockout_risk_tier = 'Low') AS low_lines,
    count(*) FILTER (stockout_risk_tier = 'Medium') AS medium_lines,
    count(*) FILTER (stockout_risk_tier = 'High') AS high_lines,
    100 * high_lines / line_count AS high_risk_pct,
    max(stockout_risk_score) AS max_score,
    coalesce(sum(sales) FILTER (stockout_risk_tier = 'High'), 0)::DOUBLE AS high_risk_revenue
FROM {{history_features}}
GROUP BY sku_id
