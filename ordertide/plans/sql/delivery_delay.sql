SELECT line_id, delivery_delay_days FROM {{history_features}}
