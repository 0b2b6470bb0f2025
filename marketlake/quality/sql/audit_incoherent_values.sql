SELECT 'delivered_before_purchase' AS check_name, count(*) AS n_rows,
    count(*) FILTER (order_delivered_customer_date < order_purchase_timestamp) AS n_bad FROM silver_orders
UNION ALL SELECT 'approved_before_purchase', count(*),
    count(*) FILTER (order_approved_at < order_purchase_timestamp) FROM silver_orders
UNION ALL SELECT 'price_not_positive', count(*), count(*) FILTER (price <= 0) FROM silver_order_items
UNION ALL SELECT 'payment_negative', count(*), count(*) FILTER (payment_value < 0) FROM order_payments
UNION ALL SELECT 'zero_voucher', count(*),
    count(*) FILTER (payment_type = 'voucher' AND payment_value = 0) FROM order_payments
UNION ALL SELECT 'score_out_of_range', count(*), count(*) FILTER (review_score NOT BETWEEN 1 AND 5) FROM silver_reviews
