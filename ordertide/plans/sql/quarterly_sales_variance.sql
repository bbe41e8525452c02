SELECT
    order_year AS "year",
    order_quarter AS "quarter",
    sum(sales)::DOUBLE AS actual_sales,
    sum(quantity)::BIGINT AS units_sold,
    round(avg(profit_margin_pct)::DECIMAL(38, 9), 1)::DOUBLE AS avg_margin_pct,
    (sum(sales) - lag(sum(sales)) OVER in_order)::DOUBLE AS qoq_variance,
    round(
        (100 * qoq_variance / nullif(lag(sum(sales)) OVER in_order, 0))::DECIMAL(38, 9), 1
    )::DOUBLE AS qoq_growth_pct
FROM {{history_features}}
WHERE order_date IS NOT NULL
GROUP BY order_year, order_quarter
WINDOW in_order AS (ORDER BY order_year, order_quarter)
ORDER BY order_year, order_quarter
