SELECT
    product_name AS product,
    product_type AS category,
    count(*) AS order_count,
    sum(sales)::DOUBLE AS total_revenue,
    sum(quantity)::BIGINT AS total_units,
    round(avg(profit_margin_pct)::DECIMAL(38, 9), 1)::DOUBLE AS avg_margin_pct,
    round(
        (100 * total_revenue / nullif(sum(sum(sales)) OVER (), 0))::DECIMAL(38, 9), 2
    )::DOUBLE AS revenue_share_pct
FROM {{history_features}}
GROUP BY product_name, product_type
ORDER BY total_revenue DESC NULLS LAST, product NULLS FIRST, category NULLS FIRST
LIMIT 10
