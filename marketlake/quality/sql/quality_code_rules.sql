WITH judged AS (
    SELECT *, CASE
        WHEN column_name = 'order_status' THEN cell IN (SELECT order_status FROM status_segments)
        WHEN column_name = 'payment_type' THEN cell IN ('credit_card', 'boleto', 'voucher', 'debit_card')
        WHEN column_name LIKE '%state' THEN cell IN (SELECT state FROM state_regions)
        ELSE regexp_full_match(cell, '[0-9]{5}')
    END AS is_valid
    FROM source_cells
    WHERE column_name IN ('order_status', 'payment_type') OR column_name LIKE '%state' OR column_name LIKE '%zip%'
)
SELECT
    table_name,
    column_name,
    count(cells) AS n_rows,
    n_rows - count(*) FILTER (is_valid) AS n_bad,
    round(10000 * (n_rows - n_bad) / nullif(n_rows, 0)) / 100 AS pct_valid,
    if(n_bad = 0 OR 100 * n_bad < n_rows, 'ok', 'failed') AS status
FROM judged
GROUP BY table_name, column_name
