SELECT
    line_id,
    stockout_risk_tier,
    dense_rank() OVER (ORDER BY coalesce(stockout_risk_tier, 'None')) - 1 AS stockout_risk_tier_enc
FROM {{history_features}}
