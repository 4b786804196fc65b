SELECT message_id, topic, producer_key, received_at, payload
FROM traffic_messages
WHERE topic IN ('edge_traffic', 'core_traffic')
