WITH sold AS (FROM {{sold_lines}}),
traffic AS (SELECT order_day, count(*) AS all_lines FROM sold GROUP BY ALL),
skus AS (
    SELECT sku_id, count(*) AS own_lines, avg(sales) AS line_value, min(order_day) AS launched
    FROM sold
    GROUP BY ALL
),
silences AS (
    SELECT
        sku_id,
        order_day + 1 AS first_day,
        coalesce(lead(order_day) OVER sku - 1, (SELECT max(order_day) FROM sold)) AS last_day,
        lead(order_day) OVER sku IS NULL AS is_ongoing
    FROM (SELECT DISTINCT sku_id, order_day FROM sold)
    WINDOW sku AS (PARTITION BY sku_id ORDER BY order_day)
),
measured AS (
    SELECT
        *,
        own_lines::DOUBLE
            * (SELECT sum(all_lines) FROM traffic WHERE order_day BETWEEN first_day AND last_day)
            / (SELECT sum(all_lines) FROM traffic WHERE order_day >= launched) AS expected_lines
    FROM silences
    JOIN skus USING (sku_id)
)
SELECT
    sku_id, first_day, last_day, is_ongoing, expected_lines,
    expected_lines * line_value AS lost_sales
FROM measured
WHERE expected_lines >= 9
