WITH counted AS (FROM order_history WHERE order_date IS NOT NULL AND quantity IS NOT NULL),
movements AS (
    SELECT product_type, order_date AS moved_at, quantity AS ordered, 0 AS shipped FROM counted
    UNION ALL
    SELECT product_type, ship_date, 0, quantity FROM counted WHERE ship_date IS NOT NULL
),
months AS (
    SELECT
        product_type AS category,
        strftime(moved_at, '%Y-%m') AS period,
        sum(ordered)::BIGINT AS units_ordered,
        sum(shipped)::BIGINT AS units_shipped,
        sum(ordered - shipped)::BIGINT AS unit_gap
    FROM movements
    GROUP BY ALL
)
SELECT *, (sum(unit_gap) OVER (PARTITION BY category ORDER BY period))::BIGINT AS backlog_units
FROM months
