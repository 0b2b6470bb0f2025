SELECT
    product_id,
    row_number() OVER (PARTITION BY product_id ORDER BY shared DESC, partner_id) AS rang,
    partner_id AS suggested_product_id,
    shared AS orders_together,
    shared / baskets AS confidence
FROM product_links
JOIN (SELECT product_id, count(*) AS baskets FROM basket_products GROUP BY product_id) USING (product_id)
QUALIFY rang <= 5
