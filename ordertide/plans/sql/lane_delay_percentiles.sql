WITH lanes AS (
    SELECT
        market,
        country,
        ship_mode,
        count(*) AS shipments,
        list_sort(list(delivery_delay_days)) AS delays,
        sum(is_late_delivery)::BIGINT AS late_count,
        coalesce(sum(sales * is_late_delivery), 0)::DOUBLE AS late_revenue
    FROM {{history_features}}
    WHERE delivery_delay_days IS NOT NULL
    GROUP BY ALL
)
SELECT
    market,
    country,
    ship_mode,
    shipments,
    delays[(shipments * 50 + 99) // 100] AS p50_delay_days,
    delays[(shipments * 90 + 99) // 100] AS p90_delay_days,
    delays[(shipments * 99 + 99) // 100] AS p99_delay_days,
    late_count,
    late_revenue
FROM lanes
