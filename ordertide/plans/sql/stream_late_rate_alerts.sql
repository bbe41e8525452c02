SELECT
    market,
    ship_date::DATE - days_before::INT AS window_start,
    count(*) AS shipments,
    sum(is_late_delivery)::BIGINT AS late_count,
    100 * late_count / shipments AS late_rate_pct
FROM (SELECT *, unnest(range(7)) AS days_before FROM {{history_features}})
WHERE ship_date IS NOT NULL
GROUP BY market, window_start
HAVING 10 * late_count >= shipments
