-- Shared step: the export's data lines with their cells and any reason to reject them.
WITH text_lines AS (
    SELECT
        record_no,
        file_name,
        array_to_string(list_transform(
            regexp_extract_all(hex(content), '..'), lambda octet: chr(('0x' || octet)::INT)
        ), '') AS line_text
    FROM order_csv
)
SELECT
    *,
    CASE
        WHEN NOT regexp_full_match(cells[1], '-?\d{1,18}') THEN 'line_id'
        WHEN NOT regexp_full_match(cells[2], '-?\d{1,18}') THEN 'order_id'
        WHEN NOT regexp_full_match(cells[10], '-?\d{1,18}(\.\d+)?') THEN 'sales'
        WHEN NOT regexp_full_match(cells[11], '-?\d{1,18}') THEN 'quantity'
        WHEN NOT regexp_full_match(cells[12], '-?\d{1,18}(\.\d+)?') THEN 'profit'
        WHEN NOT regexp_full_match(cells[13], '-?\d{1,18}(\.\d+)?') THEN 'discount_rate'
        WHEN NOT regexp_full_match(cells[14], '-?\d{1,18}') THEN 'lead_time'
    END AS not_a_number,
    CASE
        WHEN cells IS NULL OR regexp_matches(line_text, '[\r\n]') THEN 'bad_quoting'
        WHEN len(cells) > 15 THEN 'too_many_fields'
        WHEN not_a_number IS NOT NULL THEN 'bad_number'
    END AS reason
FROM {{fields_split}}
WHERE line_text <> '' AND NOT starts_with(line_text, 'Line ID,')
