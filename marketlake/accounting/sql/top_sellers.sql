SELECT
    seller_id,
    seller_city,
    seller_state,
    sum(price)::DOUBLE AS ca_genere,
    count(*) AS nb_items_vendus,
    round(100 * sum(price) / count(price))::BIGINT / 100 AS prix_moyen,
    row_number() OVER (ORDER BY sum(price) DESC NULLS LAST, seller_id) AS rang
FROM exact_lines
JOIN delivered_orders USING (order_id)
JOIN distinct_sellers USING (seller_id)
GROUP BY seller_id, seller_city, seller_state
