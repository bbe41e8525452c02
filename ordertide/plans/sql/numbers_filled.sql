-- Shared step: `unfilled` with each measure's median in its gaps.
SELECT * REPLACE (
    coalesce(sales, median(sales) OVER ()) AS sales,
    coalesce(quantity, median(quantity) OVER ())::DOUBLE AS quantity,
    coalesce(profit, median(profit) OVER ()) AS profit,
    coalesce(discount_rate, median(discount_rate) OVER ()) AS discount_rate,
    coalesce(lead_time, median(lead_time) OVER ())::DOUBLE AS lead_time
)
FROM unfilled
