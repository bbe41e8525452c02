SELECT line_id, stockout_risk_score FROM {{history_features}}
