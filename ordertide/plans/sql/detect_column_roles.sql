WITH candidates AS (
    SELECT
        file_id,
        "position",
        column_name,
        regexp_matches(column_name, 'sales|revenue|amount') AS sales,
        contains(column_name, 'order') AND contains(column_name, 'date') AS order_date,
        regexp_matches(column_name, 'ship|delivery|dispatch') AS ship_date,
        regexp_matches(column_name, 'product|category|type') AS product,
        regexp_matches(column_name, 'region|market|country|city') AS region,
        regexp_matches(column_name, 'qty|quantity|units') AS quantity,
        contains(column_name, 'profit') AS profit
    FROM {{normalize_headers}}
)
SELECT
    file_id,
    "role",
    min("position") FILTER (fits) AS "position",
    arg_min(column_name, "position") FILTER (fits) AS column_name
FROM candidates
UNPIVOT (fits FOR "role" IN (sales, order_date, ship_date, product, region, quantity, profit))
GROUP BY file_id, "role"
