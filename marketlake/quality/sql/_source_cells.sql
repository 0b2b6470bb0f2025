SELECT table_name, column_name, data_type, cells, cells[position] AS cell
FROM source_columns
LEFT JOIN source_rows USING (table_name)
