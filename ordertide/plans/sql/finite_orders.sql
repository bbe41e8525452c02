-- Shared step: the raw orders with null for NaN and infinite numbers.
SELECT * REPLACE (
    if(isfinite(sales), sales, NULL) AS sales,
    if(isfinite(profit), profit, NULL) AS profit,
    if(isfinite(discount_rate), discount_rate, NULL) AS discount_rate
)
FROM raw_orders
