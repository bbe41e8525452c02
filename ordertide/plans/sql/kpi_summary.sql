SELECT
    round_even(100 * coalesce(sum(sales), 0), 0) / 100 AS total_revenue,
    (SELECT round_even(round(100 * avg(sales), 4), 0) / 100 FROM {{monthly_demand_series}})
        AS avg_monthly_revenue,
    round_even(100 * coalesce(sum(profit), 0), 0) / 100 AS total_profit,
    trunc(coalesce(sum(quantity), 0))::BIGINT AS total_units_sold,
    round_even(round(10 * avg(delivery_delay_days), 8), 0) / 10 AS avg_delivery_delay_days,
    round_even(round(1000 * avg(is_late_delivery), 8), 0) / 10 AS late_delivery_rate_pct,
    round_even(round(10 * median(profit_margin_pct), 8), 0) / 10 AS avg_profit_margin_pct
FROM {{history_features}}
