SELECT
    table_name AS dataset,
    s.column_name,
    position,
    CASE
        WHEN bool_and(kind = 'int') THEN 'int'
        WHEN bool_and(kind IN ('int', 'bigint')) THEN 'bigint'
        WHEN bool_and(kind IN ('int', 'bigint', 'double')) THEN 'double'
        WHEN bool_and(kind = 'timestamp') THEN 'timestamp'
        ELSE 'string'
    END AS inferred_type,
    inferred_type = CASE s.data_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' ELSE lower(s.data_type) END
        AS matches_declared
FROM source_columns AS s
LEFT JOIN csv_cells AS c ON c.dataset = table_name AND c.column_name = s.column_name
WHERE table_name IN (SELECT dataset FROM csv_files)
GROUP BY table_name, s.column_name, position, s.data_type
