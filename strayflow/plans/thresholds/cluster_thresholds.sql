SELECT cluster_id, multiplier, mean_distance, stddev_distance,
    mean_distance + multiplier * stddev_distance AS threshold, line_count
FROM stats, unnest([0, 2]) m(multiplier)
