-- The Mann-Whitney statistic, from the attacks' mid-ranks.
SELECT protocol_type, count(*) FILTER (attack) AS attacks, count(*) FILTER (NOT attack) AS normals,
    (sum(mid_rank) FILTER (attack) - attacks * (attacks + 1) / 2) / nullif(attacks * normals, 0) AS auc
FROM (
    SELECT protocol_type, attack, rank() OVER (PARTITION BY protocol_type ORDER BY distance)
        + (count(*) OVER (PARTITION BY protocol_type, distance) - 1) / 2 AS mid_rank
    FROM scored_history WHERE label IS NOT NULL
)
GROUP BY protocol_type
