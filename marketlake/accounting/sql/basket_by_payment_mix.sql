WITH standing AS (SELECT * FROM paid_orders WHERE order_status NOT IN ('canceled', 'unavailable'))
SELECT
    types_paiement,
    count(*) AS nb_commandes,
    round(100 * sum(basket) / count(basket))::BIGINT / 100 AS panier_moyen,
    (SELECT round(100 * sum(basket) / count(basket))::BIGINT / 100 FROM standing) AS panier_moyen_global
FROM standing
GROUP BY types_paiement
