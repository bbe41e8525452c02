WITH days AS (
    SELECT
        sku_id,
        order_date::DATE AS order_day,
        coalesce(sum(sales), 0) AS sales,
        coalesce(sum(quantity), 0) AS units
    FROM order_history
    WHERE sku_id IS NOT NULL AND order_date IS NOT NULL
    GROUP BY ALL
)
SELECT
    sku_id,
    order_day,
    sales::DOUBLE AS day_sales,
    (sum(sales) OVER recent)::DOUBLE AS sales_30d,
    (sum(units) OVER recent)::BIGINT AS units_30d,
    units_30d / 30 AS avg_daily_units
FROM days
WINDOW recent AS (PARTITION BY sku_id ORDER BY order_day RANGE INTERVAL 29 DAYS PRECEDING)
