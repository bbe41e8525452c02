SELECT line_id, order_year, order_month, order_quarter, order_week, order_dayofweek
FROM {{history_features}}
