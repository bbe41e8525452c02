WITH series AS (
    SELECT
        sku_id,
        count(*) AS month_count,
        count(units) AS demand_months,
        [count(units) / count(*)] || list((units IS NOT NULL)::DOUBLE ORDER BY t) AS occurrences,
        [avg(units)] || list(units ORDER BY t) FILTER (units IS NOT NULL) AS sizes
    FROM {{sku_month_units}}
    GROUP BY ALL
),
smoothed AS (
    SELECT
        sku_id,
        month_count,
        demand_months,
        list_reduce(occurrences, lambda so_far, x: so_far + 0.1 * (x - so_far)) AS demand_chance,
        list_reduce(sizes, lambda so_far, x: so_far + 0.1 * (x - so_far)) AS units_per_demand
    FROM series
)
SELECT *, demand_chance * units_per_demand AS forecast_units FROM smoothed
