SELECT 'shop_orders' AS table_name, [unpack(COLUMNS(*)::VARCHAR)] AS cells FROM shop_orders
UNION ALL SELECT 'customers', [unpack(COLUMNS(*)::VARCHAR)] FROM customers
UNION ALL SELECT 'order_items', [unpack(COLUMNS(*)::VARCHAR)] FROM order_items
UNION ALL SELECT 'order_payments', [unpack(COLUMNS(*)::VARCHAR)] FROM order_payments
UNION ALL SELECT 'order_reviews', [unpack(COLUMNS(*)::VARCHAR)] FROM order_reviews
UNION ALL SELECT 'products', [unpack(COLUMNS(*)::VARCHAR)] FROM products
UNION ALL SELECT 'sellers', [unpack(COLUMNS(*)::VARCHAR)] FROM sellers
UNION ALL SELECT 'geolocation', [unpack(COLUMNS(*)::VARCHAR)] FROM geolocation
UNION ALL SELECT 'category_translation', [unpack(COLUMNS(*)::VARCHAR)] FROM category_translation
