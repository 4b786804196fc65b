SELECT channel, row_number() OVER (PARTITION BY channel ORDER BY distance - threshold DESC, message_id)::INTEGER AS rank_no,
    message_id, cluster_id, distance, threshold
FROM (SELECT *, mean_distance + 2 * stddev_distance AS threshold FROM scored_messages WHERE beyond_two_stddevs)
QUALIFY rank_no <= 10
