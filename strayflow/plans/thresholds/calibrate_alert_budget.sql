SELECT budget_per_mille, scored, min(score) AS multiplier, arg_min(above, score) AS alerts
FROM (
    SELECT (distance - mean_distance) / stddev_distance AS score,
        rank() OVER (ORDER BY score DESC) - 1 AS above, count(*) OVER () AS scored
    FROM scored_messages WHERE stddev_distance >= 1e-5
), unnest([1, 10, 50]) b(budget_per_mille)
WHERE above <= scored * budget_per_mille // 1000
GROUP BY budget_per_mille, scored
