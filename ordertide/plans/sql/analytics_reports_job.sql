SELECT 'monthly_sales_variance' AS report, count(*) AS row_count, sum(total_sales) AS control_total
FROM {{monthly_sales_variance}}
UNION ALL
SELECT 'stockout_risk_by_category', count(*), sum(total_revenue) FROM {{stockout_risk_by_category}}
UNION ALL
SELECT 'delivery_delay_by_region', count(*), sum(revenue_at_risk) FROM {{delivery_delay_by_region}}
UNION ALL
SELECT 'quarterly_sales_variance', count(*), sum(actual_sales) FROM {{quarterly_sales_variance}}
UNION ALL
SELECT 'top_products_by_revenue', count(*), sum(total_revenue) FROM {{top_products_by_revenue}}
UNION ALL
SELECT 'supply_demand_gap', count(*), sum(total_revenue) FROM {{supply_demand_gap}}
UNION ALL
SELECT 'shipping_mode_performance', count(*), sum(total_revenue) FROM {{shipping_mode_performance}}
UNION ALL
SELECT 'seasonality_index', count(*), sum(avg_monthly_sales) FROM {{seasonality_index}}
