WITH sightings AS (
    SELECT product_name, false AS is_new, line_id AS seen FROM order_history
    UNION ALL
    SELECT product_name, true, update_id FROM order_updates WHERE NOT is_cancelled
),
first_sightings AS (
    FROM sightings
    WHERE product_name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY product_name ORDER BY is_new, seen) = 1
)
SELECT row_number() OVER (ORDER BY is_new, seen) - 1 AS product_id, product_name, is_new
FROM first_sightings
