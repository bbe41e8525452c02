WITH products AS (
    SELECT product_name AS product, product_type AS category, coalesce(sum(sales), 0) AS revenue
    FROM order_history
    GROUP BY ALL
)
SELECT
    product,
    category,
    row_number() OVER best_first AS revenue_rank,
    revenue::DOUBLE AS total_revenue,
    100 * revenue / nullif(sum(revenue) OVER (), 0) AS revenue_share_pct,
    100 * sum(revenue) OVER best_first / nullif(sum(revenue) OVER (), 0) AS cumulative_share_pct
FROM products
WINDOW best_first AS (ORDER BY revenue DESC, product NULLS FIRST, category NULLS FIRST)
