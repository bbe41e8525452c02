SELECT
    order_year,
    order_month,
    count(*) AS row_count,
    count(*) AS line_count,
    coalesce(sum(sales::DECIMAL(12, 2)), 0)::DOUBLE AS total_sales,
    count(*) FILTER (is_late_delivery = 1) AS late_lines,
    count(*) FILTER (stockout_risk_tier = 'High') AS high_risk_lines
FROM {{fact_upsert_job}}
GROUP BY ALL
