SELECT line_id, revenue_per_unit FROM {{history_features}}
