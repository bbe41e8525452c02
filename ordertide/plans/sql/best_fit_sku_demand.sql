WITH sums AS (
    SELECT sku_id, year(order_date) * 12 + month(order_date) AS t, sum(quantity)::DOUBLE AS units
    FROM {{sold_lines}}
    GROUP BY ALL
),
grid AS (
    SELECT sku_id, min(t) AS first_t, unnest(range(min(t), (SELECT max(t) + 2 FROM sums))) AS t
    FROM sums
    GROUP BY sku_id
),
series AS (
    SELECT sku_id, t - first_t AS t, max(t) OVER () - t AS months_ago, coalesce(units, 0) AS y
    FROM grid
    LEFT JOIN sums USING (sku_id, t)
),
forecasts AS (
    SELECT
        *,
        [
            avg(y) OVER past,
            avg(y) OVER (sku ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING),
            lag(y) OVER sku,
            coalesce(lag(y, 12) OVER sku, avg(y) OVER past),
            if(
                t = 1,
                lag(y) OVER sku,
                greatest(regr_intercept(y, t) OVER past + t * regr_slope(y, t) OVER past, 0)
            )
        ] AS by_method
    FROM series
    WINDOW
        sku AS (PARTITION BY sku_id ORDER BY t),
        past AS (PARTITION BY sku_id ORDER BY t ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
    QUALIFY t > 0 AND months_ago <= 6
)
SELECT
    sku_id,
    ['overall_mean', 'recent_mean', 'last_month', 'year_ago', 'trend'][place] AS method,
    sqrt(avg((forecast - y) ** 2) FILTER (months_ago > 0)) AS rmse,
    max(forecast) FILTER (months_ago = 0) AS forecast_units
FROM (SELECT *, unnest(by_method) AS forecast, unnest(range(1, 6)) AS place FROM forecasts)
GROUP BY sku_id, place
QUALIFY row_number() OVER (PARTITION BY sku_id ORDER BY round(rmse, 6), place) = 1
