WITH undated AS (FROM raw_orders)
SELECT line_id, order_date, ship_date, lead_time FROM {{dates_parsed}}
