WITH versions AS (SELECT *, count(*) AS copies FROM {{finite_orders}} GROUP BY ALL),
bare AS (
    SELECT DISTINCT
        line_id, order_id, sales, quantity, profit, discount_rate, lead_time,
        regexp_replace(
            COLUMNS('_date|_mode|product_|market|country|note'),
            '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'
        )
    FROM versions
),
contents AS (SELECT line_id, count(*) AS content_count FROM bare GROUP BY line_id)
SELECT
    line_id,
    sum(copies)::BIGINT AS row_count,
    count(*) AS version_count,
    if(content_count = 1, 'padding', 'content') AS "conflict",
    min(sales) AS min_sales,
    max(sales) AS max_sales
FROM versions
JOIN contents USING (line_id)
GROUP BY line_id, content_count
HAVING count(*) > 1
