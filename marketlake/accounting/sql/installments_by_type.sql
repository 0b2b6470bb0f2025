SELECT
    payment_type,
    round(100 * sum(payment_installments) / count(payment_installments))::BIGINT / 100 AS parcelles_moyennes,
    count(*) AS nb_transactions
FROM order_payments
GROUP BY payment_type
