-- Shared step: the order history with its derived features.
WITH lines AS (FROM order_history)
FROM {{line_features}}
