-- Shared step: the four cleaning steps applied to `loaded`.
WITH undated AS (SELECT DISTINCT * FROM loaded),
unfilled AS {{dates_parsed}},
untidy AS {{numbers_filled}}
FROM {{text_tidied}}
