WITH undated AS {{finite_orders}}
SELECT sales, order_date, ship_date, product_type AS product, market AS region, quantity, profit
FROM {{dates_parsed}}
