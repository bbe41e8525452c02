-- Shared step: the non-empty lines of every upload, split into fields. The header is record 0.
WITH decoded AS (
    SELECT
        file_id,
        array_to_string(list_transform(
            regexp_extract_all(hex(content), '..'), lambda octet: chr(('0x' || octet)::INT)
        ), '') AS whole
    FROM partner_files
),
listed AS (
    SELECT
        file_id,
        list_filter(string_split_regex(whole, '\r?\n'), lambda line: line <> '') AS lines
    FROM decoded
),
text_lines AS (
    SELECT file_id, generate_subscripts(lines, 1) - 1 AS record_no, unnest(lines) AS line_text
    FROM listed
)
FROM {{fields_split}}
