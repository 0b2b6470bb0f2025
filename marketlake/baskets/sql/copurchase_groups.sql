WITH RECURSIVE reached (origin, product_id) AS (
    SELECT product_id, product_id FROM product_links GROUP BY product_id HAVING product_id < min(partner_id)
    UNION
    SELECT origin, partner_id FROM reached JOIN product_links USING (product_id)
)
SELECT product_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached
GROUP BY product_id
