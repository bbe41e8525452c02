WITH header_fields AS (
    SELECT file_id, generate_subscripts(fields, 1) - 1 AS "position", unnest(fields) AS raw_name
    FROM {{upload_lines}}
    WHERE record_no = 0
),
renamed AS (
    SELECT
        *,
        regexp_replace(raw_name, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')
            .lower().replace(' ', '_').regexp_replace('[^a-z0-9_]', '', 'g') AS column_name
    FROM header_fields
)
SELECT
    *,
    CASE
        WHEN column_name = '' THEN 'empty'
        WHEN count(*) OVER (PARTITION BY file_id, column_name) > 1 THEN 'collision'
        ELSE 'ok'
    END AS status
FROM renamed
