SELECT table_name, column_name, ordinal_position::INT AS position, data_type
FROM information_schema.columns
WHERE table_name IN (
    'shop_orders', 'customers', 'order_items', 'order_payments', 'order_reviews',
    'products', 'sellers', 'geolocation', 'category_translation'
)
