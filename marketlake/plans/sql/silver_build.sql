WITH judged AS (
    SELECT
        *,
        CASE table_name
            WHEN 'shop_orders' THEN cells[1] IS NULL OR cells[2] IS NULL
            WHEN 'order_items' THEN cells[1] IS NULL OR cells[3] IS NULL
            WHEN 'order_reviews' THEN cells[2] IS NULL
            ELSE false
        END AS lacks_key,
        CASE table_name
            WHEN 'order_items' THEN (cells[7] IS NULL)::INT
            WHEN 'order_reviews' THEN (cells[4] IS NULL)::INT + (cells[5] IS NULL)::INT
            WHEN 'products' THEN (cells[2] IS NULL)::INT
        END AS gaps
    FROM source_rows
),
fates AS (
    SELECT table_name, gaps, CASE
        WHEN lacks_key THEN 'null_key'
        WHEN table_name IN ('shop_orders', 'customers', 'products', 'sellers', 'geolocation')
            AND row_number() OVER (PARTITION BY table_name, lacks_key, cells[1]) > 1 THEN 'duplicate'
        ELSE 'kept'
    END AS fate
    FROM judged
)
SELECT
    table_name,
    count(fate) AS rows_in,
    count(*) FILTER (fate = 'null_key') AS dropped_null_key,
    count(*) FILTER (fate = 'duplicate') AS dropped_duplicate,
    count(*) FILTER (fate = 'kept') AS rows_out,
    coalesce(sum(gaps) FILTER (fate = 'kept'), 0)::BIGINT AS values_defaulted
FROM (SELECT DISTINCT table_name FROM source_columns)
LEFT JOIN fates USING (table_name)
GROUP BY table_name
