WITH amounts AS (
    SELECT
        year(order_date) AS "year", quarter(order_date) AS "quarter", product_type, market,
        sales AS actual, NULL AS planned
    FROM order_history
    WHERE order_date IS NOT NULL
    UNION ALL
    SELECT plan_year, plan_quarter, product_type, market, NULL, planned_sales
    FROM plan_entries
    QUALIFY row_number() OVER (PARTITION BY plan_line_id ORDER BY issued_at DESC, entry_id DESC) = 1
)
SELECT
    "year",
    "quarter",
    product_type AS category,
    market AS region,
    coalesce(sum(actual), 0)::DOUBLE AS actual_sales,
    sum(planned)::DOUBLE AS planned_sales,
    (coalesce(sum(actual), 0) - sum(planned))::DOUBLE AS plan_variance,
    100 * coalesce(sum(actual), 0) / nullif(sum(planned), 0) AS attainment_pct
FROM amounts
GROUP BY ALL
