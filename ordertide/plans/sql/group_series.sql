-- Shared step: the sales `y` of every `member` of `grouped` in every month of the history.
WITH sums AS (
    SELECT member, strftime(order_date, '%Y-%m') AS period, sum(sales)::DOUBLE AS y
    FROM grouped
    WHERE order_date IS NOT NULL
    GROUP BY ALL
),
grid AS (
    SELECT member, unnest((SELECT list({'period': period, 't': t}) FROM {{monthly_demand_series}}))
        AS point
    FROM (SELECT DISTINCT member FROM sums)
)
SELECT grid.member, point.t AS t, coalesce(y, 0) AS y
FROM grid
LEFT JOIN sums ON sums.member IS NOT DISTINCT FROM grid.member AND sums.period = point.period
