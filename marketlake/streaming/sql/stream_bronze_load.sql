SELECT dataset, file_count, row_count, malformed_records
FROM (SELECT dataset, count(*) AS file_count FROM csv_files GROUP BY dataset)
JOIN (SELECT DISTINCT dataset, row_count, malformed_records FROM bronze_load) USING (dataset)
