SELECT
    payment_type,
    sum(payment_value)::DOUBLE AS valeur_totale,
    count(*) AS nb_transactions,
    round(100 * sum(payment_value) / count(payment_value))::BIGINT / 100 AS valeur_moyenne,
    round(1000000 * sum(payment_value) / (SELECT nullif(100 * sum(payment_value), 0) FROM exact_payments))::BIGINT / 100
        AS pourcentage_valeur
FROM exact_payments
GROUP BY payment_type
