SELECT line_id, stockout_risk_tier FROM {{history_features}}
