-- Shared step: the six months after the history, with their place `t` on its time axis.
SELECT
    strftime((last_period || '-01')::DATE + to_months(step::INT), '%Y-%m') AS period,
    last_t + step AS t
FROM (
    SELECT max(period) AS last_period, max(t) AS last_t, unnest(range(1, 7)) AS step
    FROM {{monthly_demand_series}}
)
WHERE last_t IS NOT NULL
