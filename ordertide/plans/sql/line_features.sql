-- Shared step: every row of `lines` with its derived features.
SELECT
    *,
    ship_date::DATE - order_date::DATE - (ship_date::TIME < order_date::TIME)::INT
        AS delivery_delay_days,
    coalesce(delivery_delay_days > 3, false)::BIGINT AS is_late_delivery,
    sales::DOUBLE / nullif(quantity, 0) AS revenue_per_unit,
    100 * profit::DOUBLE / nullif(sales::DOUBLE, 0) AS profit_margin_pct,
    round_even(1000 * (z_quantity - z_sales), 0) / 1000 AS stockout_risk_score,
    CASE
        WHEN stockout_risk_score <= -0.5 THEN 'Low'
        WHEN stockout_risk_score <= 0.5 THEN 'Medium'
        WHEN stockout_risk_score > 0.5 THEN 'High'
    END AS stockout_risk_tier,
    year(order_date) AS order_year,
    month(order_date) AS order_month,
    quarter(order_date) AS order_quarter,
    week(order_date) AS order_week,
    isodow(order_date) - 1 AS order_dayofweek,
    strftime(order_date, '%Y-%m') AS period
FROM (
    SELECT
        *,
        (quantity - avg(quantity) OVER ()) / nullif(stddev_samp(quantity) OVER (), 0) AS z_quantity,
        (sales - avg(sales) OVER ()) / nullif(stddev_samp(sales) OVER (), 0) AS z_sales
    FROM lines
)
