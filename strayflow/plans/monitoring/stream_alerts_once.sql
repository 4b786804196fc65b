SELECT message_id, producer_key, received_at, channel, cluster_id, distance
FROM scored_messages
WHERE beyond_two_stddevs
