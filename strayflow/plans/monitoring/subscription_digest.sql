SELECT subscription_id, subscriber_id, count(message_id) AS records, count(*) FILTER (beyond_mean) AS anomalies,
    max(received_at) FILTER (beyond_mean) AS last_anomaly_at
FROM subscriptions AS s LEFT JOIN scored_messages AS m
    ON coalesce(s.protocol_type = m.protocol_type, true) AND coalesce(s.service = m.service, true)
    AND started_at <= received_at AND coalesce(received_at < ended_at, true)
GROUP BY subscription_id, subscriber_id
