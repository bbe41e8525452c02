WITH grouped AS (SELECT product_type AS member, * FROM order_history),
seasons AS (
    SELECT
        member,
        month(order_date) AS month_no,
        avg(sales) / nullif(round(avg(avg(sales)) OVER (PARTITION BY member), 12), 0) AS factor
    FROM grouped
    WHERE order_date IS NOT NULL
    GROUP BY member, month_no
)
SELECT
    trend.member AS category,
    period,
    trend.forecast_sales AS trend_sales,
    coalesce(factor, 1) AS season_factor,
    trend_sales * season_factor AS forecast_sales
FROM {{group_forecast}} AS trend
LEFT JOIN seasons
    ON seasons.member IS NOT DISTINCT FROM trend.member AND month_no = right(period, 2)::INT
