SELECT
    line_id,
    sku_id,
    profit_margin_pct,
    median(profit_margin_pct) OVER (PARTITION BY sku_id) AS sku_median_margin_pct,
    sales * sku_median_margin_pct / 100 - profit AS lost_profit
FROM {{history_features}}
WHERE sku_id IS NOT NULL AND profit_margin_pct IS NOT NULL
QUALIFY sales > 0 AND profit < 0 AND round(sku_median_margin_pct, 12) > 0
