SELECT stockout_risk_tier AS tier, count(*) AS row_count
FROM {{history_features}}
WHERE stockout_risk_tier IS NOT NULL
GROUP BY ALL
