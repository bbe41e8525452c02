SELECT
    sku_id,
    order_day,
    units,
    avg(units) OVER baseline AS usual_units,
    (units - usual_units) / greatest(stddev_samp(units) OVER baseline, 1) AS excess_sigmas
FROM (SELECT sku_id, order_day, sum(quantity)::BIGINT AS units FROM {{sold_lines}} GROUP BY ALL)
WINDOW baseline AS (
    PARTITION BY sku_id ORDER BY order_day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING
)
QUALIFY count(*) OVER baseline = 28 AND excess_sigmas > 4
