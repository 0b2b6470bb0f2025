WITH dated AS (
    SELECT order_id, strftime(order_purchase_timestamp, '%Y-%m') AS mois, dense_rank() OVER (ORDER BY mois) AS step
    FROM delivered_orders
    WHERE mois IS NOT NULL
),
scores AS (
    SELECT d.*, review_score AS score
    FROM dated AS d
    LEFT JOIN silver_reviews AS r ON r.order_id = d.order_id AND review_score BETWEEN 1 AND 5
),
months AS (
    SELECT
        mois,
        step,
        count(DISTINCT order_id) AS order_count,
        round(10000 * count(DISTINCT order_id) FILTER (score IS NOT NULL) / order_count) / 100 AS reviewed_pct,
        avg(score) AS avg_rating,
        nullif(count(score), 0) AS n
    FROM scores
    GROUP BY mois, step
)
SELECT
    m.mois,
    order_count,
    reviewed_pct,
    avg_rating,
    avg(score) AS baseline_rating,
    (avg_rating - avg(score)) / sqrt(nullif(var_samp(score), 0) * (1 / n + 1 / count(score))) AS z_score,
    coalesce(z_score < -3, false) AS alert
FROM months AS m
LEFT JOIN scores AS s ON s.step BETWEEN m.step - 6 AND m.step - 1
GROUP BY m.mois, order_count, reviewed_pct, avg_rating, n
