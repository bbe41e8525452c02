SELECT DISTINCT
    order_date AS "date",
    year(order_date) AS "year",
    quarter(order_date) AS "quarter",
    month(order_date) AS "month",
    week(order_date) AS "week",
    day(order_date) AS "day",
    dayname(order_date) AS day_of_week
FROM order_history
WHERE order_date IS NOT NULL
ORDER BY 1
