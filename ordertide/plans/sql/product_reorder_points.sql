WITH undated AS (FROM raw_orders),
lines AS (
    SELECT DISTINCT ON (line_id)
        regexp_replace(product_name, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS product,
        order_date, quantity, lead_time
    FROM {{dates_parsed}}
    ORDER BY product DESC, order_date DESC, quantity DESC, lead_time DESC
),
filled AS (
    SELECT * REPLACE (
        coalesce(quantity, median(quantity) OVER ())::DOUBLE AS quantity,
        coalesce(lead_time, median(lead_time) OVER ())::DOUBLE AS lead_time
    )
    FROM lines
),
sold AS (
    SELECT product, order_date::DATE AS sold_on, quantity, lead_time
    FROM filled
    WHERE order_date IS NOT NULL AND quantity > 0
),
products AS (
    SELECT
        product,
        avg(lead_time) FILTER (lead_time >= 0) AS lead_days,
        max(max(sold_on)) OVER () - min(sold_on) + 1 AS day_count,
        sum(quantity) / day_count AS avg_daily_units
    FROM sold
    GROUP BY product
),
days AS (SELECT product, sum(quantity) AS units FROM sold GROUP BY product, sold_on)
SELECT
    product,
    avg_daily_units,
    lead_days,
    -- The factor is the 95th percentile of the standard normal distribution.
    1.6448536269514722 * sqrt(lead_days / day_count * (
        sum((units - avg_daily_units) ** 2) + (day_count - count(*)) * avg_daily_units ** 2
    )) AS safety_stock,
    avg_daily_units * lead_days + safety_stock AS reorder_point
FROM products
JOIN days USING (product)
WHERE product <> ''
GROUP BY product, avg_daily_units, lead_days, day_count
