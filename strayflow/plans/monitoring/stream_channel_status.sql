SELECT channel, count(*) AS records, count(*) FILTER (beyond_mean) AS anomalies,
    arg_max(message_id, (received_at, message_id)) AS last_message_id, max(received_at) AS last_received_at,
    arg_max(CASE WHEN beyond_mean THEN 'anomalous' ELSE 'normal' END, (received_at, message_id)) AS last_verdict,
    max(received_at) FILTER (beyond_mean) AS last_anomaly_at
FROM scored_live
GROUP BY channel
