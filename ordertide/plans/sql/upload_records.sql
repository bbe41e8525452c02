-- Shared step: the accepted records of the uploads that have a usable header.
FROM {{upload_lines}}
QUALIFY record_no > 0
    AND len(fields) <= first(len(fields)) OVER (PARTITION BY file_id ORDER BY record_no)
