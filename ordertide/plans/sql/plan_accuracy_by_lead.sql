WITH actuals AS (
    SELECT
        year(order_date) AS year,
        quarter(order_date) AS quarter,
        product_type,
        market,
        coalesce(sum(sales), 0) AS actual
    FROM order_history
    WHERE order_date IS NOT NULL
    GROUP BY ALL
),
snapshots AS (
    SELECT *, (make_date(year, 3 * quarter - 2, 1) - days_ahead::INT)::TIMESTAMP AS cutoff
    FROM (SELECT DISTINCT year, quarter, unnest([60, 30, 0]::BIGINT[]) AS days_ahead FROM actuals)
),
plans AS (
    SELECT year, quarter, days_ahead, product_type, market, planned_sales AS planned
    FROM snapshots
    JOIN plan_entries ON issued_at <= cutoff
    QUALIFY (plan_year, plan_quarter) = (year, quarter) AND 1 = row_number() OVER (
        PARTITION BY year, quarter, days_ahead, plan_line_id ORDER BY issued_at DESC, entry_id DESC
    )
),
cells AS (
    SELECT
        year, quarter, days_ahead,
        coalesce(sum(planned), 0) AS planned,
        coalesce(sum(actual), 0) AS actual
    FROM (FROM plans UNION ALL BY NAME FROM actuals JOIN snapshots USING (year, quarter))
    GROUP BY year, quarter, days_ahead, product_type, market
)
SELECT
    year,
    quarter,
    days_ahead,
    sum(planned)::DOUBLE AS planned_sales,
    sum(actual)::DOUBLE AS actual_sales,
    100 * sum(planned - actual)::DOUBLE / nullif(actual_sales, 0) AS bias_pct,
    100 * sum(abs(planned - actual))::DOUBLE / nullif(actual_sales, 0) AS error_pct
FROM cells
GROUP BY year, quarter, days_ahead
