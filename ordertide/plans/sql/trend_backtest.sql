WITH grouped AS (SELECT [product_type, market] AS member, * FROM order_history),
series AS {{group_series}},
origins AS (
    SELECT
        member,
        t,
        regr_slope(y, t) OVER so_far AS slope,
        regr_intercept(y, t) OVER so_far AS intercept
    FROM series
    WINDOW so_far AS (PARTITION BY member ORDER BY t)
),
misses AS (
    SELECT member, later.t - origins.t AS horizon, intercept + slope * later.t - later.y AS miss
    FROM origins
    JOIN series AS later USING (member)
    WHERE origins.t >= 11 AND later.t - origins.t BETWEEN 1 AND 6
)
SELECT
    member[1] AS category,
    member[2] AS region,
    horizon,
    count(*) AS forecast_count,
    avg(abs(miss)) AS mae,
    sqrt(avg(miss * miss)) AS rmse
FROM misses
GROUP BY ALL
