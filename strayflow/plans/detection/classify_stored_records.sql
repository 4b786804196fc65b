SELECT line_id, channel, cluster_id, distance, mean_distance AS threshold,
    CASE WHEN beyond_mean THEN 'anomalous' ELSE 'normal' END AS verdict
FROM scored_captured
