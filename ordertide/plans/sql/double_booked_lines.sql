SELECT
    order_id,
    min(line_id) AS first_line_id,
    max(line_id) AS last_line_id,
    count(*) AS booking_count,
    (sum(sales) - sales)::DOUBLE AS overstated_sales
FROM order_history
GROUP BY
    order_id, customer_id, sku_id, order_date, ship_date, ship_mode, product_type, product_name,
    market, country, sales, quantity, profit
HAVING count(*) > 1
