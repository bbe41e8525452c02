SELECT 'kpi_cards' AS panel, label AS item, 'value' AS metric, "value" FROM {{kpi_cards}}
UNION ALL
SELECT 'monthly_demand', period, unnest(['actual', 'forecast']), unnest([actual, forecast])
FROM {{forecast_chart_series}}
UNION ALL
SELECT
    'stockout', category,
    unnest(['risk', 'orders', 'high_risk_pct']), unnest([risk, orders, high_risk_pct])
FROM {{category_risk_ranking}}
UNION ALL
SELECT 'regional', region, unnest(['late_pct', 'revenue']), unnest([late_pct, revenue])
FROM {{region_late_vs_target}}
UNION ALL
SELECT 'seasonality', month_name, 'index', "index" FROM {{seasonality_profile}}
UNION ALL
SELECT 'scatter', category, unnest(['revenue', 'delay']), unnest([revenue, delay])
FROM {{revenue_delay_quadrant}}
