WITH counted AS (
    SELECT
        *,
        count(product_name) OVER (PARTITION BY sku_id, product_name) AS name_uses,
        count(product_type) OVER (PARTITION BY sku_id, product_type) AS category_uses
    FROM order_history
    WHERE sku_id IS NOT NULL
),
chosen AS (
    SELECT
        *,
        first(product_name) OVER (PARTITION BY sku_id ORDER BY name_uses DESC, line_id) AS "name",
        first(product_type) OVER (PARTITION BY sku_id ORDER BY category_uses DESC, line_id) AS kind,
        product_name <> "name" OR product_type <> kind AS is_misfiled
    FROM counted
)
SELECT
    sku_id,
    any_value("name") AS product_name,
    any_value(kind) AS product_type,
    count(DISTINCT product_name) AS name_count,
    count(DISTINCT product_type) AS category_count,
    count(*) AS line_count,
    coalesce(sum(sales), 0)::DOUBLE AS total_revenue,
    count(*) FILTER (is_misfiled) AS misfiled_lines,
    coalesce(sum(sales) FILTER (is_misfiled), 0)::DOUBLE AS misfiled_revenue
FROM chosen
GROUP BY sku_id
