WITH placed AS (
    SELECT customer_id, order_id, min(order_date) AS ordered_at, max(is_late_delivery) AS is_late
    FROM {{history_features}}
    WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
    GROUP BY ALL
),
customers AS (
    SELECT
        customer_id,
        count(*) AS order_count,
        sum(is_late)::BIGINT AS late_orders,
        string_split(string_agg(is_late::VARCHAR, '' ORDER BY ordered_at, order_id), '0') AS runs
    FROM placed
    GROUP BY customer_id
)
SELECT
    * EXCLUDE (runs),
    length(list_max(runs)) AS longest_late_streak,
    length(runs[-1]) AS current_late_streak
FROM customers
