-- Shared step: six months of the trend of every `member` of `grouped`.
SELECT member, coming.period AS period, intercept + slope * coming.t AS forecast_sales
FROM (
    SELECT
        member,
        if(count(*) > 1, regr_slope(y, t), 0) AS slope,
        if(count(*) > 1, regr_intercept(y, t), max(y)) AS intercept,
        unnest((SELECT list({'period': period, 't': t}) FROM {{coming_months}})) AS coming
    FROM {{group_series}}
    GROUP BY member
)
