WITH cells AS (
    FROM (SELECT nullif(COLUMNS(*), NULL)::VARCHAR FROM {{finite_orders}})
    UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
),
valued AS (
    SELECT
        column_name,
        cell,
        CASE WHEN column_name IN ('sales', 'quantity', 'profit', 'discount_rate', 'lead_time')
            THEN cell::DOUBLE
        END AS amount
    FROM (DESCRIBE raw_orders)
    LEFT JOIN cells USING (column_name)
)
SELECT
    column_name,
    (SELECT count(*) FROM raw_orders) - count(cell) AS null_count,
    count(DISTINCT if(amount = 0, '0', cell)) AS distinct_count,
    min(amount) AS min_value,
    max(amount) AS max_value,
    avg(amount) AS mean_value,
    stddev_samp(amount) AS stddev_value
FROM valued
GROUP BY column_name
