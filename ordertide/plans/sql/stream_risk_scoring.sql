WITH scored AS (
    SELECT DISTINCT
        update_id,
        line_id,
        sku_id,
        (quantity - (SELECT avg(quantity) FROM order_history))
            / (SELECT nullif(stddev_samp(quantity), 0) FROM order_history) AS z_quantity,
        (sales - (SELECT avg(sales) FROM order_history))
            / (SELECT nullif(stddev_samp(sales), 0) FROM order_history) AS z_sales
    FROM order_updates
    WHERE NOT is_cancelled
)
SELECT
    update_id,
    line_id,
    sku_id,
    round_even(1000 * (z_quantity - z_sales), 0) / 1000 AS stockout_risk_score,
    CASE
        WHEN stockout_risk_score <= -0.5 THEN 'Low'
        WHEN stockout_risk_score <= 0.5 THEN 'Medium'
        WHEN stockout_risk_score > 0.5 THEN 'High'
    END AS stockout_risk_tier
FROM scored
