SELECT
    period,
    sales AS actual_sales,
    NULL::DOUBLE AS forecast_sales,
    sales AS "value",
    t = max(t) OVER () AS on_forecast_line
FROM {{monthly_demand_series}}
UNION ALL
SELECT period, NULL, forecast_sales, forecast_sales, true FROM {{trend_forecast}}
ORDER BY period
