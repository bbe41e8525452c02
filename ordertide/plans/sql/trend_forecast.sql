SELECT
    coming.period,
    round_even(round(100 * (intercept + slope * coming.t), 4), 0) / 100 AS forecast_sales,
    'forecast' AS "type"
FROM {{coming_months}} AS coming
JOIN {{trend_fit}} AS line ON line.t = 0
