SELECT
    round_even(round(100 * avg(abs(actual_sales - fitted_sales)), 4), 0) / 100 AS mae,
    CASE
        WHEN min(actual_sales) < max(actual_sales) THEN round_even(
            round(1000 - 1000 * avg((actual_sales - fitted_sales) ** 2) / var_pop(actual_sales), 7),
            0
        ) / 1000
        WHEN count(*) > 1 THEN 1
    END AS r2
FROM {{trend_fit}}
