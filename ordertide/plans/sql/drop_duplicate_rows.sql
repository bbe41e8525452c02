SELECT DISTINCT * FROM {{finite_orders}}
