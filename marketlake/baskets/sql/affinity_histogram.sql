WITH extent AS (
    SELECT
        min(achetes_ensemble) - if(count(DISTINCT achetes_ensemble) = 1, 0.5, 0) AS low,
        greatest(max(achetes_ensemble) - min(achetes_ensemble), 1) AS width
    FROM category_affinity
    HAVING count(*) > 0
),
bins AS (SELECT *, unnest(range(30))::INT AS bin FROM extent)
SELECT
    bin,
    (30 * low + bin * width) / 30 AS lower_edge,
    (30 * low + (bin + 1) * width) / 30 AS upper_edge,
    (
        SELECT count(*)
        FROM category_affinity
        WHERE 30 * (achetes_ensemble - low) >= bin * width
            AND (30 * (achetes_ensemble - low) < (bin + 1) * width OR bin = 29)
    ) AS pair_count,
    (SELECT avg(n) FROM (SELECT achetes_ensemble AS n FROM category_affinity ORDER BY n DESC LIMIT 15)) AS top15_mean
FROM bins
