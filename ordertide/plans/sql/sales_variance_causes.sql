WITH months AS (
    SELECT
        product_type AS category,
        strftime(order_date, '%Y-%m') AS period,
        sum(sales) AS revenue,
        sum(quantity) AS units
    FROM order_history
    WHERE order_date IS NOT NULL AND sales IS NOT NULL AND quantity IS NOT NULL
    GROUP BY ALL
)
SELECT
    category,
    period,
    (revenue - lag(revenue) OVER in_order)::DOUBLE AS sales_change,
    (units - lag(units) OVER in_order) * lag(revenue / nullif(units, 0)) OVER in_order
        AS volume_effect,
    revenue - units * lag(revenue / nullif(units, 0)) OVER in_order AS price_effect
FROM months
WINDOW in_order AS (PARTITION BY category ORDER BY period)
QUALIFY sales_change IS NOT NULL
