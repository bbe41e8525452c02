WITH loaded AS {{finite_orders}}
FROM {{rows_cleaned}}
