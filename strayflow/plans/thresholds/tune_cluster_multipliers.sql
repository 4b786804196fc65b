SELECT cluster_id, count(*) AS records, multiplier, mean_distance + multiplier * stddev_distance AS threshold,
    count(*) FILTER (attack AND distance <= mean_distance + multiplier * stddev_distance) AS missed,
    count(*) FILTER (NOT attack AND distance > mean_distance + multiplier * stddev_distance) AS false_alarms
FROM scored_history, unnest([0, 0.5, 1, 2, 3, 4, 6]::DOUBLE[]) m(multiplier)
WHERE attack IS NOT NULL AND mean_distance IS NOT NULL
GROUP BY cluster_id, multiplier, mean_distance, stddev_distance
QUALIFY row_number() OVER (PARTITION BY cluster_id ORDER BY missed + false_alarms, multiplier) = 1
