SELECT
    table_name AS dataset,
    s.column_name,
    count(record_id) AS row_count,
    count(record_id) - count(*) FILTER (is_readable) AS null_count,
    (SELECT count(*) FROM csv_malformed_records AS m WHERE m.dataset = table_name) AS malformed_records
FROM source_columns AS s
LEFT JOIN csv_cells AS c ON c.dataset = table_name AND c.column_name = s.column_name
GROUP BY table_name, s.column_name
