SELECT * REPLACE (price::DECIMAL(18, 2) AS price, freight_value::DECIMAL(18, 2) AS freight_value)
FROM silver_order_items
