WITH grouped AS (SELECT sku_id AS member, * FROM order_history)
SELECT member AS sku_id, period, forecast_sales FROM {{group_forecast}}
