SELECT
    period,
    market,
    count(*) AS line_count,
    coalesce(sum(sales), 0)::DOUBLE AS total_sales,
    coalesce(sum(quantity), 0)::BIGINT AS total_units,
    sum(is_late_delivery)::BIGINT AS late_count
FROM {{history_features}}
WHERE order_date IS NOT NULL
GROUP BY ALL
