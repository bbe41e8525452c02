WITH untidy AS (FROM raw_orders)
SELECT line_id, ship_mode, product_type, product_name, market, country, note FROM {{text_tidied}}
