WITH categories AS (
    SELECT
        product_type AS category,
        sum(sales)::DOUBLE AS revenue,
        avg(delivery_delay_days) AS delay,
        round(avg(stockout_risk_score), 11) AS score
    FROM {{history_features}}
    GROUP BY ALL
)
SELECT
    category,
    revenue,
    delay,
    CASE WHEN score <= -0.5 THEN 'Low' WHEN score > 0.5 THEN 'High' WHEN score <= 0.5 THEN 'Medium'
    END AS risk,
    ['Low', 'High'][1 + (round(revenue - avg(revenue) OVER (), 6) > 0)::INT] || ' Revenue, '
        || ['Low', 'High'][1 + (round(delay - avg(delay) OVER (), 10) > 0)::INT] || ' Delay'
        AS quadrant
FROM categories
