WITH undated AS (SELECT DISTINCT * EXCLUDE (record_no) FROM {{read_raw_csv}}),
untidy AS {{dates_parsed}}
FROM {{text_tidied}}
