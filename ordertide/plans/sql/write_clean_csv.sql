WITH lines AS {{clean_orders}}
SELECT * EXCLUDE (z_quantity, z_sales, period) FROM {{line_features}}
