SELECT table_name, count(cells) AS row_count, count(cells) - count(DISTINCT cells) AS duplicate_rows
FROM (SELECT DISTINCT table_name FROM source_columns)
LEFT JOIN source_rows USING (table_name)
GROUP BY table_name
