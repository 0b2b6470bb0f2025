WITH judged AS (
    SELECT price, CASE
        WHEN order_id IS NULL OR product_id IS NULL THEN 'null_key'
        WHEN price IS NULL OR price <= 0 OR price >= 10000 THEN 'bad_price'
        WHEN freight_value < 0 OR freight_value >= 500 THEN 'bad_freight'
        WHEN product_id NOT IN (SELECT product_id FROM products) THEN 'unknown_product'
        WHEN seller_id IS NULL OR seller_id NOT IN (SELECT seller_id FROM sellers) THEN 'unknown_seller'
        WHEN row_number() OVER (PARTITION BY line) = 1 THEN 'accepted'
        ELSE 'duplicate'
    END AS verdict
    FROM order_items AS line
)
SELECT verdict, count(*) AS row_count, coalesce(sum(price::DECIMAL(18, 2)), 0)::DOUBLE AS price_total
FROM judged
GROUP BY verdict
