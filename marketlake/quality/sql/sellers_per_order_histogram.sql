SELECT nb_sellers, count(*) AS order_count
FROM (SELECT count(DISTINCT seller_id) AS nb_sellers FROM silver_order_items GROUP BY order_id)
GROUP BY nb_sellers
