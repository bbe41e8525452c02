WITH month_ends AS (
    SELECT last_day(unnest(
        generate_series(date_trunc('month', min(order_date)), max(order_date), INTERVAL 1 MONTH)
    )) AS month_end
    FROM order_history
),
open_lines AS (
    SELECT month_end, market, sales, month_end - order_date::DATE AS age
    FROM order_history
    JOIN month_ends
        ON order_date::DATE <= month_end AND coalesce(ship_date::DATE, 'infinity') > month_end
)
SELECT
    strftime(month_end, '%Y-%m') AS period,
    market,
    count(*) AS open_lines,
    coalesce(sum(sales), 0)::DOUBLE AS open_sales,
    count(*) FILTER (age > 7) AS lines_over_7_days,
    count(*) FILTER (age > 30) AS lines_over_30_days,
    count(*) FILTER (age > 90) AS lines_over_90_days,
    max(age) AS oldest_days
FROM open_lines
GROUP BY ALL
