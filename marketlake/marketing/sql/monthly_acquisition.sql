WITH months AS (SELECT mois_acquisition, count(*) AS nouveaux_clients FROM persons GROUP BY mois_acquisition)
SELECT
    *,
    CASE WHEN count(*) OVER around = 3 THEN avg(nouveaux_clients) OVER around END AS moyenne_mobile,
    100 * (nouveaux_clients - lag(nouveaux_clients) OVER around) / lag(nouveaux_clients) OVER around AS variation_pct
FROM months
WHERE mois_acquisition IS NOT NULL
WINDOW around AS (ORDER BY mois_acquisition ROWS BETWEEN 1 PRECEDING AND 1 FOLLOWING)
UNION ALL
SELECT *, NULL, NULL FROM months WHERE mois_acquisition IS NULL
