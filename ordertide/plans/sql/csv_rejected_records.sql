SELECT
    record_no,
    file_name,
    reason,
    if(reason = 'bad_number', not_a_number, NULL) AS bad_column,
    line_text
FROM {{export_lines_checked}}
WHERE reason IS NOT NULL
