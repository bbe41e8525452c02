SELECT
    "month",
    seasonality_index AS "index",
    strftime(make_date(2000, "month", 1), '%b') AS month_name,
    CASE WHEN "index" > 115 THEN 'Peak Demand' WHEN "index" < 85 THEN 'Low Demand' ELSE 'Normal' END
        AS tier,
    CASE WHEN "index" IS NOT NULL THEN greatest(round("index" - 100, 1), 0) END AS buffer_pct
FROM {{seasonality_index}}
ORDER BY 1
