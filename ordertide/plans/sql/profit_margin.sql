SELECT line_id, profit_margin_pct FROM {{history_features}}
