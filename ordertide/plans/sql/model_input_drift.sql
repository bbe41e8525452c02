WITH lines AS (FROM {{history_features}} WHERE order_date IS NOT NULL),
inputs AS (
    SELECT
        period IN (SELECT DISTINCT period FROM lines ORDER BY period DESC LIMIT 6) AS is_recent,
        unnest([
            'market', 'country', 'ship_mode', 'product_type', 'size_class', 'stockout_risk_tier'
        ]) AS feature,
        unnest([
            market, country, ship_mode, product_type,
            length(to_base(greatest(quantity, 1), 4))::VARCHAR, stockout_risk_tier
        ]) AS level
    FROM lines
),
levels AS (
    SELECT feature, count_if(is_recent) AS recent, count_if(NOT is_recent) AS earlier
    FROM inputs
    GROUP BY feature, level
),
shares AS (
    SELECT
        *,
        (recent::DOUBLE + 0.5) / sum(recent::DOUBLE + 0.5) OVER (PARTITION BY feature) AS p,
        (earlier::DOUBLE + 0.5) / sum(earlier::DOUBLE + 0.5) OVER (PARTITION BY feature) AS q
    FROM levels
)
SELECT
    feature,
    count(*) AS level_count,
    count(*) FILTER (earlier = 0) AS new_levels,
    if(sum(earlier) > 0, sum((p - q) * ln(p / q)), NULL) AS stability_index,
    CASE
        WHEN stability_index > 0.25 THEN 'shifted'
        WHEN stability_index > 0.1 THEN 'shifting'
        WHEN stability_index <= 0.1 THEN 'stable'
    END AS verdict
FROM shares
GROUP BY feature
