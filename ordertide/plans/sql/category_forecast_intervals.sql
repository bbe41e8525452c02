WITH RECURSIVE grouped AS (SELECT product_type AS member, * FROM order_history),
points AS (
    SELECT
        *,
        if(count(*) OVER line > 1, regr_slope(y, t) OVER line, 0) AS slope,
        if(count(*) OVER line > 1, regr_intercept(y, t) OVER line, y) AS intercept
    FROM {{group_series}}
    WINDOW line AS (PARTITION BY member)
),
fits AS (
    SELECT
        member,
        slope,
        intercept,
        count(*) AS n,
        avg(t) AS mean_t,
        regr_sxx(y, t) AS spread,
        if(n > 2, sum((y - intercept - slope * t) ** 2) / (n - 2), NULL) AS scatter,
        unnest((SELECT list({'period': period, 't': t}) FROM {{coming_months}})) AS coming
    FROM points
    GROUP BY member, slope, intercept
),
-- With t = sqrt(d) * tan(angle), Student's density is cos(angle) ** (d - 1) up to a factor.
-- Newton's steps on Simpson's rule find the angle that holds 95%.
student(d, angle, step) AS (
    SELECT greatest(max(n) - 2, 1), 0::DOUBLE, 0 FROM fits
    UNION ALL
    SELECT
        d,
        angle + (
            0.95 * sqrt(pi()) / 2 * exp(lgamma(d / 2) - lgamma((d + 1) / 2))
            - angle / 6000 * list_aggregate(list_transform(range(2001), lambda i:
                if(i IN (0, 2000), 1, 2 + 2 * (i % 2)) * cos(angle * i / 2000) ** (d - 1)
            ), 'fsum')
        ) / cos(angle) ** (d - 1),
        step + 1
    FROM student
    WHERE step < 12
)
SELECT
    member AS category,
    coming.period AS period,
    intercept + slope * coming.t AS forecast_sales,
    sqrt(scatter * (1 + 1 / n + (coming.t - mean_t) ** 2 / spread)) AS standard_error,
    forecast_sales - sqrt(d) * tan(angle) * standard_error AS low_sales,
    forecast_sales + sqrt(d) * tan(angle) * standard_error AS high_sales
FROM fits, student
WHERE step = 12
