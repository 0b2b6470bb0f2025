WITH headers AS (
    SELECT table_name, list(column_name ORDER BY position) AS names FROM source_columns GROUP BY table_name
)
SELECT
    table_name,
    array_to_string(list_filter(names, lambda name, position: cells[position] IS NULL), ',') AS null_columns,
    count(*) AS row_count,
    round(10000 * row_count / sum(row_count) OVER (PARTITION BY table_name)) / 100 AS row_pct
FROM source_rows
JOIN headers USING (table_name)
GROUP BY table_name, null_columns
QUALIFY null_columns <> ''
