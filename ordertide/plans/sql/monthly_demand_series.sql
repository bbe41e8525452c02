SELECT *, row_number() OVER (ORDER BY period) - 1 AS t
FROM (
    SELECT
        year(order_date) AS order_year,
        month(order_date) AS order_month,
        coalesce(sum(sales), 0)::DOUBLE AS sales,
        strftime(order_date, '%Y-%m') AS period
    FROM order_history
    WHERE order_date IS NOT NULL
    GROUP BY ALL
)
