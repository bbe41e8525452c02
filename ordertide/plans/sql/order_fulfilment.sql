WITH orders AS (
    SELECT
        market,
        min(period) AS period,
        count(ship_date) = count(*) AS is_complete,
        count(DISTINCT ship_date::DATE) > 1 AS is_split,
        sum(is_late_delivery) = 0 AS is_punctual
    FROM {{history_features}}
    WHERE order_date IS NOT NULL
    GROUP BY order_id, market
)
SELECT
    period,
    market,
    count(*) AS order_count,
    count(*) FILTER (is_complete) AS complete_orders,
    count(*) FILTER (is_split) AS split_orders,
    count(*) FILTER (is_complete AND is_punctual) AS perfect_orders,
    100 * perfect_orders / order_count AS perfect_pct
FROM orders
GROUP BY period, market
