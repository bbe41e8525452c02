WITH orders AS (
    SELECT
        min(order_date) AS ordered_at,
        max(is_late_delivery) = 1 AS was_late,
        lead(ordered_at) OVER (PARTITION BY customer_id ORDER BY ordered_at, order_id) AS next_at
    FROM {{history_features}}
    WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
    GROUP BY customer_id, order_id
)
SELECT
    year(ordered_at) AS year,
    was_late,
    count(*) AS order_count,
    count(*) FILTER (next_at <= ordered_at + INTERVAL 90 DAYS) AS repeat_count,
    100 * repeat_count / order_count AS repeat_pct
FROM orders
WHERE ordered_at + INTERVAL 90 DAYS <= (SELECT max(order_date) FROM order_history)
GROUP BY 1, 2
