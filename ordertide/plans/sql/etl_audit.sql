WITH lines AS {{clean_orders}},
gaps AS (
    SELECT subject, count(*) - count(amount) AS missing, median(amount) AS middle
    FROM {{drop_duplicate_rows}}
    UNPIVOT INCLUDE NULLS (
        amount FOR subject IN (sales, quantity, profit, discount_rate, lead_time)
    )
    GROUP BY subject
    HAVING missing > 0
)
SELECT 'input_rows' AS metric, 'all' AS subject, count(*)::DOUBLE AS "value" FROM raw_orders
UNION ALL SELECT 'input_columns', 'all', 15
UNION ALL
SELECT 'duplicates_removed', 'all', (SELECT count(*) FROM raw_orders) - count(*) FROM lines
UNION ALL SELECT 'clean_rows', 'all', count(*) FROM lines
UNION ALL SELECT 'late_delivery_rate_pct', 'all', 100 * avg(is_late_delivery) FROM {{line_features}}
UNION ALL SELECT 'nulls_filled', subject, missing FROM gaps
UNION ALL SELECT 'median', subject, middle FROM gaps
UNION ALL SELECT 'table_rows', 'dim_product', count(DISTINCT product_type) FROM lines
UNION ALL SELECT 'table_rows', 'dim_region', count(DISTINCT market) FROM lines
UNION ALL SELECT 'table_rows', 'dim_date', count(DISTINCT order_date) FROM lines
UNION ALL SELECT 'table_rows', 'fact_orders', count(*) FROM lines
