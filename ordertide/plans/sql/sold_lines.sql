-- Shared step: the dated lines that take units of a known SKU out of stock.
SELECT *, order_date::DATE AS order_day, strftime(order_date, '%Y-%m') AS period
FROM order_history
WHERE sku_id IS NOT NULL AND order_date IS NOT NULL AND quantity > 0
