WITH texts AS (
    SELECT file_id, dataset, unnest(regexp_extract_all(csv_text, '(?:"[^"]*"|[^"\n])+')[2:]) AS line FROM csv_files
),
records AS (
    SELECT
        row_number() OVER () AS record_id,
        file_id,
        dataset,
        [
            nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '')
            FOR field IN regexp_extract_all(regexp_replace(line, '\r$', '') || ',', '((?:"[^"]*")+|[^,]*),', 1)
        ] AS fields
    FROM texts
    WHERE line <> chr(13)
)
SELECT
    record_id,
    file_id,
    dataset,
    column_name,
    data_type,
    fields,
    fields[position] AS cell,
    CASE
        WHEN regexp_full_match(cell, '[+-]?[0-9]+') AND try_cast(cell AS INT) IS NOT NULL THEN 'int'
        WHEN regexp_full_match(cell, '[+-]?[0-9]+') AND try_cast(cell AS BIGINT) IS NOT NULL THEN 'bigint'
        WHEN regexp_full_match(cell, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN 'double'
        WHEN strftime(try_strptime(cell, '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S') = cell THEN 'timestamp'
        WHEN cell IS NOT NULL THEN 'string'
    END AS kind,
    CASE data_type
        WHEN 'INTEGER' THEN kind = 'int'
        WHEN 'DOUBLE' THEN kind IN ('int', 'bigint', 'double')
        WHEN 'TIMESTAMP' THEN kind = 'timestamp'
        ELSE kind = kind
    END AS is_readable
FROM records
JOIN source_columns ON table_name = dataset
