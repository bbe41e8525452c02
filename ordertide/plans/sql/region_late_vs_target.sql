SELECT
    region,
    late_delivery_rate_pct AS late_pct,
    revenue_at_risk AS revenue,
    late_pct < 10 AS meets_target
FROM {{delivery_delay_by_region}}
ORDER BY late_pct DESC, region NULLS FIRST
