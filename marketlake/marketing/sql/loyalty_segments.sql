SELECT
    segment,
    coalesce(sum(l.nombre_clients), 0)::BIGINT AS nombre_clients,
    round(1000 * coalesce(sum(l.nombre_clients), 0) / (SELECT sum(nombre_clients) FROM loyalty_by_person)) / 10
        AS pourcentage
FROM (VALUES ('Un achat', 1, 1), ('2-3 achats', 2, 3), ('4+ achats', 4, 1e30)) AS segments (segment, low, high)
LEFT JOIN loyalty_by_person AS l ON nombre_commandes BETWEEN low AND high
GROUP BY segment
