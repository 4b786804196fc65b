SELECT protocol_type, service, count(DISTINCT message_id) AS records, count(DISTINCT producer_key) AS producers,
    min(received_at) AS first_seen, max(received_at) AS last_seen
FROM live ANTI JOIN connection_history USING (protocol_type, service)
GROUP BY protocol_type, service
