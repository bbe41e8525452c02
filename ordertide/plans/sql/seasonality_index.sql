WITH months AS (
    SELECT month(order_date) AS "month", avg(sales) AS line_mean
    FROM order_history
    WHERE order_date IS NOT NULL
    GROUP BY ALL
),
ratios AS (
    SELECT *, (100 * line_mean / nullif(avg(line_mean) OVER (), 0))::DECIMAL(38, 9) AS points
    FROM months
)
SELECT
    "month",
    round(line_mean::DECIMAL(38, 9), 2)::DOUBLE AS avg_monthly_sales,
    round(points, 1)::DOUBLE AS seasonality_index,
    CASE WHEN points > 115 THEN 'Peak Demand' WHEN points < 85 THEN 'Low Demand' ELSE 'Normal' END
        AS demand_tier
FROM ratios
ORDER BY 1
