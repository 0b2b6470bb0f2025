WITH flagged_lines AS (
    SELECT
        price > 9000 AS is_extreme_price,
        price::DECIMAL(18, 2) > (SELECT cut FROM price_cut) AS is_top_percent,
        freight_value IS NULL AS is_null_freight_value
    FROM order_items
    WHERE order_id IS NOT NULL AND product_id IS NOT NULL
),
of_orders AS (
    SELECT count(*) AS row_count, sum(COLUMNS('^is_|order_total')::DECIMAL(18, 2)) FROM orders_enriched
),
of_lines AS (SELECT count(*) AS row_count, sum(COLUMNS(*)::INT) FROM flagged_lines),
of_products AS (
    SELECT count(*) AS row_count, sum(COLUMNS('^is_')::INT), count(COLUMNS('_english')) FROM products_enriched
),
of_addresses AS (
    SELECT count(*) AS row_count, count(zip_code_prefix) AS zip_code_prefix, sum(point_count) AS point_count
    FROM addresses_geocoded
),
controls (dataset, row_count, column_name, total) AS (
    SELECT 'orders_enriched', * FROM of_orders UNPIVOT INCLUDE NULLS (total FOR name IN (* EXCLUDE row_count))
    UNION ALL
    SELECT 'order_items_enriched', * FROM of_lines UNPIVOT INCLUDE NULLS (total FOR name IN (* EXCLUDE row_count))
    UNION ALL
    SELECT 'products_enriched', * FROM of_products UNPIVOT INCLUDE NULLS (total FOR name IN (* EXCLUDE row_count))
    UNION ALL
    SELECT 'addresses_enriched', * FROM of_addresses UNPIVOT INCLUDE NULLS (total FOR name IN (* EXCLUDE row_count))
)
SELECT dataset, column_name, row_count, coalesce(total, 0)::DOUBLE AS control_total FROM controls
