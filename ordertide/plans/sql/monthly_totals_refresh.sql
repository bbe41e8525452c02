WITH sides AS (
    SELECT order_date, market, sales, false AS is_after FROM order_history
    UNION ALL
    SELECT order_date, market, sales, true FROM {{merged_lines}}
),
totals AS (
    SELECT
        strftime(order_date, '%Y-%m') AS period,
        market,
        count(*) FILTER (NOT is_after) AS lines_before,
        count(*) FILTER (is_after) AS lines_after,
        coalesce(sum(sales) FILTER (NOT is_after), 0) AS sales_before,
        coalesce(sum(sales) FILTER (is_after), 0) AS sales_after
    FROM sides
    WHERE order_date IS NOT NULL
    GROUP BY ALL
)
SELECT
    * REPLACE (sales_before::DOUBLE AS sales_before, sales_after::DOUBLE AS sales_after),
    lines_before <> lines_after OR sales_before <> sales_after AS is_restated
FROM totals
