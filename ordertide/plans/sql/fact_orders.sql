WITH lines AS (FROM order_history)
FROM {{fact_columns}}
