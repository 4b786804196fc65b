SELECT DISTINCT subscriber_id, message_id, received_at, channel,
    m.protocol_type || ',' || m.service || ',' || CASE WHEN beyond_mean THEN 'anomalous' ELSE 'normal' END AS message
FROM scored_live AS m JOIN subscriptions AS s
    ON coalesce(s.protocol_type = m.protocol_type, true) AND coalesce(s.service = m.service, true)
    AND started_at <= received_at AND coalesce(received_at < ended_at, true)
