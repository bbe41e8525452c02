WITH checked AS (
    SELECT *, loaded_at::DATE <= last_day(order_date) + days_after::INT AS is_loaded
    FROM (SELECT *, unnest([0, 3, 7, 30, 90]::BIGINT[]) AS days_after FROM order_history)
    WHERE order_date IS NOT NULL
)
SELECT
    strftime(order_date, '%Y-%m') AS period,
    days_after,
    100 * count(*) FILTER (is_loaded) / count(*) AS lines_pct,
    100 * coalesce(sum(sales) FILTER (is_loaded), 0) / nullif(sum(sales), 0) AS sales_pct
FROM checked
GROUP BY ALL
