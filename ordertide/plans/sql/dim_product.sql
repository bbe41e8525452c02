SELECT row_number() OVER (ORDER BY min(line_id)) - 1 AS product_id, product_type
FROM order_history
GROUP BY product_type
