WITH watched AS (
    SELECT
        *,
        coalesce(ship_date, greatest(max(order_date) OVER (), max(ship_date) OVER ())) AS seen_until
    FROM order_history
),
waits AS (
    SELECT
        market,
        ship_mode,
        ship_date,
        (epoch_us(seen_until) - epoch_us(order_date)) // 86400000000 AS days
    FROM watched
    WHERE seen_until >= order_date
),
steps AS (
    SELECT DISTINCT
        market,
        ship_mode,
        days,
        count(*) OVER (PARTITION BY market, ship_mode ORDER BY days DESC) AS waiting_lines,
        count(ship_date) OVER (PARTITION BY market, ship_mode, days) AS shipped_lines
    FROM waits
)
SELECT *, 100 - 100 * product(1 - shipped_lines / waiting_lines) OVER so_far AS shipped_pct
FROM steps
WHERE shipped_lines > 0
WINDOW so_far AS (PARTITION BY market, ship_mode ORDER BY days)
