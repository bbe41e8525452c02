WITH grouped AS (SELECT {'category': product_type, 'region': market} AS member, * FROM order_history),
forecasts AS (SELECT *, (period || '-01')::DATE AS first_day FROM {{group_forecast}}),
amounts AS (
    FROM {{quarterly_actuals_vs_plan}}
    UNION ALL BY NAME
    SELECT year(first_day) AS "year", quarter(first_day) AS "quarter", unnest(member), forecast_sales
    FROM forecasts
),
sums AS (
    SELECT
        "year", "quarter", category, region,
        coalesce(sum(actual_sales), 0) AS actual_sales,
        coalesce(sum(forecast_sales), 0) AS forecast_sales,
        sum(planned_sales) AS planned
    FROM amounts
    WHERE ["year", "quarter" * 3] IN (SELECT [year(first_day), month(first_day)] FROM forecasts)
    GROUP BY ALL
)
SELECT
    * EXCLUDE (planned),
    actual_sales + forecast_sales AS outlook_sales,
    planned AS planned_sales,
    outlook_sales - planned AS plan_variance
FROM sums
