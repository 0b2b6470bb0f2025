WITH sales AS (
    SELECT product_id, price FROM exact_lines JOIN delivered_orders USING (order_id)
    UNION ALL
    SELECT product_id, NULL FROM products
),
ranked AS (
    SELECT
        product_id,
        coalesce(100 * sum(price), 0)::BIGINT AS cents,
        row_number() OVER (ORDER BY cents DESC, product_id) AS rang,
        sum(greatest(cents, 0)) OVER (ORDER BY cents DESC, product_id) AS so_far,
        sum(greatest(cents, 0)) OVER () AS total
    FROM sales
    GROUP BY product_id
)
SELECT
    product_id,
    rang,
    cents / 100 AS revenue,
    round(10000 * so_far / nullif(total, 0)) / 100 AS cumulative_share_pct,
    CASE
        WHEN 100 * (so_far - cents) < 80 * total THEN 'A'
        WHEN 100 * (so_far - cents) < 95 * total THEN 'B'
        ELSE 'C'
    END AS abc_class
FROM ranked
