SELECT cluster_id, count(*) AS records,
    CASE WHEN avg(distance) < 1e-5 THEN 0 ELSE avg(distance) END AS mean_distance,
    CASE WHEN stddev_pop(distance) < 1e-5 THEN 0 ELSE stddev_pop(distance) END AS stddev_distance,
    CASE WHEN max(distance) < 1e-5 THEN 0 ELSE max(distance) END AS max_distance
FROM scored_history
GROUP BY cluster_id
