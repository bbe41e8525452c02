WITH months AS (
    SELECT
        product_type AS category,
        market AS region,
        period,
        order_year * 12 + order_month AS month_no,
        avg(delivery_delay_days) AS delay,
        round(avg(stockout_risk_score), 11) > 0.5 AS is_risky,
        sum(sales) AS sales
    FROM {{history_features}}
    WHERE order_date IS NOT NULL
    GROUP BY ALL
),
rated AS (
    SELECT
        *,
        CASE
            WHEN delay > 5 AND is_risky THEN 'CRITICAL — Intervene Now'
            WHEN delay > 3 OR is_risky THEN 'WARNING — Monitor Closely'
            ELSE 'STABLE'
        END AS status
    FROM months
),
marked AS (
    SELECT *, lag((month_no + 1, status)) OVER pair IS DISTINCT FROM (month_no, status) AS is_first
    FROM rated
    WINDOW pair AS (PARTITION BY category, region ORDER BY month_no)
),
numbered AS (
    SELECT *, sum(is_first::INT) OVER (PARTITION BY category, region ORDER BY month_no) AS spell
    FROM marked
)
SELECT
    category,
    region,
    min(period) AS first_period,
    max(period) AS last_period,
    status AS supply_demand_status,
    count(*) AS month_count,
    coalesce(sum(sales), 0)::DOUBLE AS total_revenue
FROM numbered
GROUP BY category, region, status, spell
