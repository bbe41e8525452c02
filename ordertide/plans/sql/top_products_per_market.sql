WITH products AS (
    SELECT
        market,
        year(order_date) AS "year",
        quarter(order_date) AS "quarter",
        product_name AS product,
        product_type AS category,
        coalesce(sum(sales), 0) AS revenue
    FROM order_history
    WHERE order_date IS NOT NULL
    GROUP BY ALL
)
SELECT
    market,
    "year",
    "quarter",
    row_number() OVER (rivals ORDER BY revenue DESC, product NULLS FIRST, category NULLS FIRST)
        AS revenue_rank,
    product,
    category,
    revenue::DOUBLE AS total_revenue,
    100 * revenue / nullif(sum(revenue) OVER rivals, 0) AS revenue_share_pct
FROM products
WINDOW rivals AS (PARTITION BY market, "year", "quarter")
QUALIFY revenue_rank <= 10
