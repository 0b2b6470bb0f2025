SELECT order_id, customer_id, order_status, types_paiement, valeur_totale_payee::DECIMAL(18, 2) AS basket
FROM silver_orders
JOIN payments_per_order USING (order_id)
