SELECT
    table_name,
    column_name,
    if(is_text, 'string', 'timestamp_ntz') AS data_type,
    count(cell) AS value_count,
    min(cell) AS min_value,
    max(cell) AS max_value,
    count(*) FILTER (cell = '') AS empty_count,
    count(*) FILTER (cell <> trim(cell, ' ')) AS padded_count,
    max(length(cell)) FILTER (is_text)::INT AS max_length
FROM (
    SELECT table_name, column_name, cell, data_type = 'VARCHAR' AS is_text
    FROM source_cells
    WHERE data_type NOT IN ('INTEGER', 'DOUBLE')
)
GROUP BY table_name, column_name, is_text
