SELECT
    record_no,
    cells[1]::BIGINT AS line_id,
    cells[2]::BIGINT AS order_id,
    cells[3] AS order_date,
    cells[4] AS ship_date,
    cells[5] AS ship_mode,
    cells[6] AS product_type,
    cells[7] AS product_name,
    cells[8] AS market,
    cells[9] AS country,
    cells[10]::DOUBLE AS sales,
    cells[11]::BIGINT AS quantity,
    cells[12]::DOUBLE AS profit,
    cells[13]::DOUBLE AS discount_rate,
    cells[14]::BIGINT AS lead_time,
    cells[15] AS note
FROM {{export_lines_checked}}
WHERE reason IS NULL
