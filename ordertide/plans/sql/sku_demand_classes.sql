WITH skus AS (
    SELECT
        sku_id,
        coalesce(sum(sales), 0) AS revenue,
        count(*) / count(units) AS demand_interval,
        var_pop(units) / avg(units) ** 2 AS size_variation
    FROM {{sku_month_units}}
    GROUP BY ALL
),
ranked AS (
    SELECT
        *,
        sum(revenue) OVER (ORDER BY revenue DESC, sku_id) - revenue AS ahead,
        sum(revenue) OVER () AS everything,
        round(size_variation, 10) > 0.49::DOUBLE AS is_uneven
    FROM skus
)
SELECT
    sku_id,
    revenue::DOUBLE AS total_revenue,
    CASE
        WHEN revenue > 0 AND ahead < 0.80 * everything THEN 'A'
        WHEN revenue > 0 AND ahead < 0.95 * everything THEN 'B'
        ELSE 'C'
    END AS abc_class,
    demand_interval,
    size_variation,
    CASE
        WHEN demand_interval > 1.32::DOUBLE THEN if(is_uneven, 'lumpy', 'intermittent')
        ELSE if(is_uneven, 'erratic', 'smooth')
    END AS pattern
FROM ranked
