-- Shared step: the fact rows of `lines`.
SELECT
    line_id, order_date, ship_mode, product_type, product_name, market, country,
    sales::DOUBLE AS sales, quantity, profit::DOUBLE AS profit,
    delivery_delay_days, is_late_delivery, revenue_per_unit, profit_margin_pct,
    stockout_risk_score, stockout_risk_tier, order_year, order_month, order_quarter, order_week
FROM {{line_features}}
