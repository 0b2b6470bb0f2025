WITH priced AS (SELECT *, (SELECT cut FROM price_cut) AS cut FROM exact_lines)
SELECT
    order_id,
    order_item_id,
    product_id,
    price::DOUBLE AS price,
    price > 9000 AS is_extreme_price,
    price > cut AS is_top_percent,
    cut::DOUBLE AS p99_price
FROM priced
WHERE price > 9000 OR price > cut
