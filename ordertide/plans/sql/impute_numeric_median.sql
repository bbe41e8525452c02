WITH unfilled AS {{finite_orders}}
SELECT line_id, sales, quantity, profit, discount_rate, lead_time FROM {{numbers_filled}}
