SELECT line_id, is_late_delivery FROM {{history_features}}
