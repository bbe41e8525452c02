SELECT period, actual_sales AS actual, forecast_sales AS forecast, "value", on_forecast_line
FROM {{actual_forecast_series}}
ORDER BY period
