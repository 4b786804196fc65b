SELECT message_id, cluster_id, distance, mean_distance AS threshold,
    CASE WHEN beyond_mean THEN 'anomalous' ELSE 'normal' END AS verdict, channel,
    protocol_type || ',' || service || ',' || verdict AS message,
    '(' || verdict || ',(' || protocol_type || ',' || service || '))' AS archive_line
FROM scored_live
