SELECT CASE protocol_type WHEN 'udp' THEN 'udp' ELSE 'tcp.http' END AS selection,
    message_id, protocol_type, service, CASE WHEN beyond_mean THEN 'anomalous' ELSE 'normal' END AS verdict
FROM scored_live
WHERE protocol_type = 'udp' OR (protocol_type = 'tcp' AND service = 'http')
