WITH sloped AS (
    SELECT
        *,
        if(count(*) OVER () > 1, regr_slope(sales, t) OVER (), 0) AS slope,
        if(count(*) OVER () > 1, regr_intercept(sales, t) OVER (), sales) AS intercept
    FROM {{monthly_demand_series}}
)
SELECT period, t, sales AS actual_sales, intercept + slope * t AS fitted_sales, slope, intercept
FROM sloped
