SELECT
    *,
    100 * chiffre_affaires / nullif(sum(chiffre_affaires::DECIMAL(28, 2)) OVER (), 0) AS revenue_share_pct,
    CASE
        WHEN note_moyenne IS NULL THEN 'unrated'
        WHEN rang <= 15 AND note_moyenne >= 4 THEN 'top_performer'
        WHEN rang <= 15 THEN 'demanded_low_rated'
        WHEN note_moyenne >= 4 THEN 'niche'
        ELSE 'weak'
    END AS position
FROM top_categories
