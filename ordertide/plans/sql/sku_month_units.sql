-- Shared step: each SKU's units and sales in every month with orders since its first sale.
WITH axis AS (SELECT period, t FROM {{monthly_demand_series}}),
sums AS (
    SELECT sku_id, t, sum(quantity)::DOUBLE AS units, sum(sales) AS sales
    FROM {{sold_lines}}
    JOIN axis USING (period)
    GROUP BY ALL
),
grid AS (
    SELECT sku_id, unnest(range(min(t), (SELECT count(*) FROM axis))) AS t
    FROM sums
    GROUP BY sku_id
)
FROM grid LEFT JOIN sums USING (sku_id, t)
