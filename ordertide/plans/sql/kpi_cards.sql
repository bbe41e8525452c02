SELECT
    unnest([
        'Total Revenue', 'Avg Monthly Revenue', 'Units Sold', 'Late Delivery Rate',
        'Avg Profit Margin'
    ]) AS label,
    unnest([
        total_revenue, avg_monthly_revenue, total_units_sold, late_delivery_rate_pct,
        avg_profit_margin_pct
    ]) AS "value"
FROM {{kpi_summary}}
