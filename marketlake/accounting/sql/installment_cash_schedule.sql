WITH plans AS (
    SELECT
        date_trunc('month', order_purchase_timestamp) AS bought_in,
        (100 * payment_value)::BIGINT AS cents,
        greatest(coalesce(payment_installments, 1), 1) AS n
    FROM exact_payments
    JOIN silver_orders USING (order_id)
    WHERE order_status NOT IN ('canceled', 'unavailable') AND bought_in IS NOT NULL AND cents IS NOT NULL
),
months AS (
    SELECT
        strftime(bought_in + to_months(k::INT), '%Y-%m') AS month,
        sum(if(k = 0, cents, 0)) AS sold,
        sum(cents // n + if(k = 0, cents % n, 0)) AS due
    FROM (SELECT *, unnest(range(n)) AS k FROM plans)
    GROUP BY month
)
SELECT
    month,
    sold / 100 AS amount_sold,
    due / 100 AS amount_due,
    sum(sold - due) OVER (ORDER BY month) / 100 AS outstanding
FROM months
