WITH RECURSIVE sold AS (
    SELECT sku_id, t, coalesce(sum(quantity), 0)::DOUBLE AS y
    FROM order_history
    JOIN {{monthly_demand_series}} AS axis ON axis.period = strftime(order_date, '%Y-%m')
    WHERE sku_id IS NOT NULL
    GROUP BY ALL
),
steps (sku_id, t, height, trend) AS (
    SELECT sku_id, min(t), arg_min(y, t), 0::DOUBLE FROM sold GROUP BY sku_id
    UNION ALL
    SELECT
        steps.sku_id,
        steps.t + 1,
        0.3 * coalesce(y, 0) + 0.7 * (height + trend) AS new_height,
        0.1 * (new_height - height) + 0.9 * trend
    FROM steps
    LEFT JOIN sold ON sold.sku_id = steps.sku_id AND sold.t = steps.t + 1
    WHERE steps.t < (SELECT max(t) FROM {{monthly_demand_series}})
)
SELECT
    sku_id,
    count(*) AS month_count,
    arg_max(height, t) AS level_units,
    arg_max(height + trend, t) AS forecast_units
FROM steps
GROUP BY sku_id
