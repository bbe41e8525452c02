SELECT
    order_year,
    order_month,
    sum(sales)::DOUBLE AS total_sales,
    sum(quantity)::BIGINT AS total_units,
    round(avg(profit_margin_pct)::DECIMAL(38, 9), 1)::DOUBLE AS avg_margin_pct,
    (sum(sales) - lag(sum(sales)) OVER months)::DOUBLE AS mom_sales_variance,
    round(
        (100 * mom_sales_variance / nullif(lag(sum(sales)) OVER months, 0))::DECIMAL(38, 9), 1
    )::DOUBLE AS mom_growth_pct
FROM {{history_features}}
WHERE order_date IS NOT NULL
GROUP BY order_year, order_month
WINDOW months AS (ORDER BY order_year, order_month)
ORDER BY order_year, order_month
