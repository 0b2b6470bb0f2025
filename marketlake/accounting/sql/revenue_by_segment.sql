SELECT
    segment,
    sum(price)::DOUBLE AS ca_produits,
    sum(freight_value)::DOUBLE AS total_frais_livraison,
    (sum(price) + sum(freight_value))::DOUBLE AS ca_total
FROM status_segments
LEFT JOIN silver_orders USING (order_status)
LEFT JOIN exact_lines USING (order_id)
GROUP BY segment
