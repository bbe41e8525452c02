FROM {{fact_orders}}
