SELECT
    market,
    coalesce(sum(sales), 0)::DOUBLE AS total_sales,
    count(sales) AS order_count,
    round_even(round(10 * avg(delivery_delay_days), 8), 0) / 10 AS avg_delay,
    avg(is_late_delivery) AS late_rate,
    round_even(round(1000 * late_rate, 8), 0) / 10 AS late_rate_pct
FROM {{history_features}}
WHERE market IS NOT NULL
GROUP BY market
ORDER BY total_sales DESC, market
LIMIT 15
