WITH places AS (
    SELECT file_id, map(list("role"), list("position" + 1)) AS place
    FROM {{detect_column_roles}}
    GROUP BY file_id
),
undated AS (
    SELECT
        file_id,
        record_no,
        cells[place['order_date']] AS order_date,
        cells[place['ship_date']] AS ship_date,
        cells[place['product']] AS product,
        cells[place['region']] AS region,
        cells[place['sales']] AS sales,
        cells[place['quantity']] AS quantity,
        cells[place['profit']] AS profit
    FROM {{upload_records}} AS records
    JOIN places USING (file_id)
)
SELECT
    file_id, record_no, order_date, ship_date, product, region,
    nullif(
        regexp_extract(COLUMNS('^(sales|quantity|profit)$'), '^-?\d{1,18}(\.\d+)?$'), ''
    )::DOUBLE AS '\1'
FROM {{dates_parsed}}
