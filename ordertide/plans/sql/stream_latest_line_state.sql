WITH lines AS {{winning_updates}},
counts AS (
    SELECT line_id, count(DISTINCT update_id) AS change_count FROM order_updates GROUP BY line_id
)
SELECT
    line_id, update_id, updated_at, is_cancelled, ship_date, sales::DOUBLE AS sales, quantity,
    delivery_delay_days, change_count
FROM {{line_features}} AS latest
JOIN counts USING (line_id)
