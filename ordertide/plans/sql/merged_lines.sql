-- Shared step: the order history with the change feed applied.
FROM order_history WHERE line_id NOT IN (SELECT line_id FROM order_updates)
UNION ALL BY NAME
FROM {{winning_updates}} WHERE NOT is_cancelled
