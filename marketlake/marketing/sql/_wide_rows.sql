SELECT
    order_id, customer_id, customer_unique_id, customer_state, order_purchase_timestamp, is_late,
    order_item_id, product_id, product_category_name, product_category_name_english, seller_id, seller_state,
    price, freight_value, payment_sequential, payment_type, payment_value, review_id, review_score
FROM delivered_orders
LEFT JOIN distinct_customers USING (customer_id)
LEFT JOIN categorised_lines USING (order_id)
LEFT JOIN distinct_sellers USING (seller_id)
LEFT JOIN order_payments USING (order_id)
LEFT JOIN silver_reviews USING (order_id)
