SELECT
    strftime(order_purchase_timestamp, '%Y-%m') AS month,
    count(*) AS nb_items,
    sum(price)::DOUBLE AS ca_produits,
    sum(freight_value)::DOUBLE AS total_frais_livraison,
    (sum(price) + sum(freight_value))::DOUBLE AS ca_total
FROM exact_lines
JOIN delivered_orders USING (order_id)
GROUP BY ALL
