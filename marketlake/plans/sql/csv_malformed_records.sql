SELECT
    file_id,
    dataset,
    fields[1] AS first_field,
    len(fields)::INT AS field_count,
    CASE
        WHEN len(fields) < count(*) THEN 'too_few_fields'
        WHEN len(fields) > count(*) THEN 'too_many_fields'
        WHEN NOT bool_and(is_readable) THEN 'unreadable_value'
    END AS reason
FROM csv_cells
GROUP BY record_id, file_id, dataset, fields
HAVING reason IS NOT NULL
