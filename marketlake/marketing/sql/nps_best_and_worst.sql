SELECT
    side,
    row_number() OVER (
        PARTITION BY side ORDER BY if(side = 'best', -nps_score, nps_score), product_category_name_english
    ) AS rang,
    product_category_name_english,
    nb_avis,
    nps_score
FROM (SELECT *, unnest(['best', 'worst']) AS side FROM nps_by_category)
QUALIFY rang <= 10
