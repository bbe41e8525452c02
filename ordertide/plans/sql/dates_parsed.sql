-- Shared step: `undated` with its two date columns as timestamps.
WITH spellings AS (
    SELECT written, regexp_replace(written, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS bare
    FROM (SELECT order_date AS written FROM undated UNION SELECT ship_date FROM undated)
),
readings AS (
    SELECT
        written,
        try_strptime(
            replace(bare, 'T', ' '), ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d', '%m/%d/%Y %H:%M', '%m/%d/%Y']
        ) AS moment
    FROM spellings
    WHERE regexp_full_match(
        bare, '\d{4}-\d\d-\d\d([ T]\d\d:\d\d:\d\d)?|\d\d?/\d\d?/\d{4}( \d\d?:\d\d)?'
    )
),
valid AS (FROM readings WHERE year(moment) BETWEEN 1678 AND 2261)
SELECT undated.* REPLACE (ordered.moment AS order_date, shipped.moment AS ship_date)
FROM undated
LEFT JOIN valid AS ordered ON ordered.written = undated.order_date
LEFT JOIN valid AS shipped ON shipped.written = undated.ship_date
