SELECT to_timestamp(floor(epoch_us(received_at) / 300e6) * 300) AS batch_start, protocol_type, service,
    CASE WHEN beyond_mean THEN 'anomalous' ELSE 'normal' END AS verdict, count(*) AS records
FROM scored_live
GROUP BY ALL
