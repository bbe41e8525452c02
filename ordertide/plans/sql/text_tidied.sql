-- Shared step: `untidy` with its descriptive text filled and stripped.
SELECT
    line_id, order_id, order_date, ship_date,
    regexp_replace(
        coalesce(COLUMNS('^(ship_mode|product_type|product_name|market|country)$'), 'Unknown'),
        '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'
    ) AS '\1',
    sales, quantity, profit, discount_rate, lead_time,
    regexp_replace(coalesce(note, 'Unknown'), '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS note
FROM untidy
