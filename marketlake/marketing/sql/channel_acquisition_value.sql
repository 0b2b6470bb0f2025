WITH acquired AS (
    SELECT mois_acquisition, channel, count(*) AS new_persons, 100 * sum(revenue) AS earned
    FROM persons
    LEFT JOIN (SELECT DISTINCT * FROM customer_channels) USING (customer_unique_id)
    GROUP BY ALL
),
expenses AS (
    SELECT strftime(spent_on, '%Y-%m') AS month, channel, 100 * sum(amount::DECIMAL(18, 2)) AS spent
    FROM (SELECT DISTINCT * FROM marketing_spend)
    GROUP BY ALL
)
SELECT
    coalesce(a.mois_acquisition, month) AS mois_acquisition,
    coalesce(a.channel, e.channel) AS channel,
    coalesce(new_persons, 0) AS nouveaux_clients,
    coalesce(spent, 0) / 100 AS spend_total,
    coalesce(earned, 0) / 100 AS revenue_total,
    round(coalesce(spent, 0) / new_persons) / 100 AS acquisition_cost,
    round(earned / new_persons) / 100 AS lifetime_value,
    CASE WHEN spent > 0 THEN round(100 * coalesce(earned, 0) / spent) / 100 END AS return_on_spend
FROM acquired AS a
FULL JOIN expenses AS e ON a.mois_acquisition IS NOT DISTINCT FROM month AND a.channel IS NOT DISTINCT FROM e.channel
