SELECT
    product_id,
    region_id,
    year(order_date) AS "year",
    count(*) AS line_count,
    coalesce(sum(sales), 0)::DOUBLE AS total_sales
FROM order_history AS fact
JOIN {{dim_product}} AS products ON fact.product_type IS NOT DISTINCT FROM products.product_type
JOIN {{dim_region}} AS regions ON fact.market IS NOT DISTINCT FROM regions.market
GROUP BY ALL
