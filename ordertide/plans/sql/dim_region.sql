SELECT row_number() OVER (ORDER BY min(line_id)) - 1 AS region_id, market
FROM order_history
GROUP BY market
