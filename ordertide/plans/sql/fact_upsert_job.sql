WITH lines AS {{merged_lines}}
FROM {{fact_columns}}
