-- Shared step: every `line_text` of `text_lines` as unquoted `fields`, null for broken quoting,
-- and as `cells`, in which the missing-value words are null.
SELECT
    *,
    CASE WHEN regexp_full_match(',' || line_text, '(,("([^"]|"")*"|[^",]*))+') THEN list_transform(
        regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"|[^,]*)', 1),
        lambda field: if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
    ) END AS fields,
    list_transform(fields, lambda field: if(
        field IN ('', 'NA', 'N/A', 'n/a', '#N/A', '<NA>', 'NULL', 'null', 'NaN', 'nan', 'None'),
        NULL, field
    )) AS cells
FROM text_lines
