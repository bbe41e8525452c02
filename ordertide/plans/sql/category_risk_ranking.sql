WITH means AS (
    SELECT product_type, avg(round(stockout_risk_score * 1000)) / 1000 AS score
    FROM {{history_features}}
    GROUP BY ALL
)
SELECT
    category,
    avg_stockout_risk AS risk,
    total_orders AS orders,
    high_risk_pct,
    CASE WHEN score <= -0.5 THEN 'Low' WHEN score <= 0.5 THEN 'Medium' WHEN score > 0.5 THEN 'High' END
        AS tier
FROM {{stockout_risk_by_category}}
JOIN means ON product_type IS NOT DISTINCT FROM category
ORDER BY risk DESC, category NULLS FIRST
