SELECT
    line_id, order_month, order_quarter, order_week, order_year, stockout_risk_tier_enc,
    sales::DOUBLE AS label
FROM {{history_features}} AS enriched
JOIN {{encode_risk_tier}} AS codes USING (line_id)
WHERE order_date IS NOT NULL AND sales IS NOT NULL
