WITH column_cells AS (
    SELECT file_id, "position", column_name, record_no, cells["position" + 1] AS cell
    FROM {{normalize_headers}} AS header_fields
    LEFT JOIN {{upload_records}} AS records USING (file_id)
)
SELECT
    file_id,
    "position",
    column_name,
    CASE
        WHEN count(record_no) = 0 THEN 'string'
        WHEN bool_or(NOT regexp_full_match(cell, '-?\d{1,18}(\.\d+)?')) THEN 'string'
        WHEN bool_or(cell IS NULL OR contains(cell, '.')) THEN 'double'
        ELSE 'bigint'
    END AS inferred_type,
    count(cell) AS value_count,
    count(record_no) - count(cell) AS null_count
FROM column_cells
GROUP BY ALL
