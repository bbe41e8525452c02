SELECT
    line_id, sku_id, order_date, ship_date, product_type, market, sales::DOUBLE AS sales, quantity,
    update_id,
    updated_at AS valid_from,
    lead(updated_at) OVER line AS valid_to
FROM (FROM order_history UNION ALL BY NAME SELECT DISTINCT * FROM order_updates)
WINDOW line AS (PARTITION BY line_id ORDER BY updated_at NULLS FIRST, update_id)
QUALIFY is_cancelled IS NOT TRUE AND (valid_from = valid_to) IS NOT TRUE
