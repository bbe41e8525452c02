SELECT line_id, "rule", order_id
FROM (
    SELECT
        line_id,
        order_id,
        order_date IS NULL AS no_order_date,
        ship_date IS NULL AS no_ship_date,
        ship_date < order_date AS ships_before_order,
        sales IS NULL OR quantity IS NULL OR profit IS NULL AS missing_measure,
        quantity = 0 AS zero_quantity,
        sales = 0 AS zero_sales
    FROM order_history
)
UNPIVOT (is_broken FOR "rule" IN (COLUMNS(* EXCLUDE (line_id, order_id))))
WHERE is_broken
