SELECT
    order_id,
    sum(payment_value)::DOUBLE AS valeur_totale_payee,
    max(payment_installments) AS max_parcelles,
    coalesce(string_agg(DISTINCT payment_type, ',' ORDER BY payment_type), '') AS types_paiement
FROM exact_payments
GROUP BY order_id
