SELECT to_timestamp(floor(epoch_us(coalesce(sent_at, received_at)) / 300e6) * 300) AS window_start, channel,
    count(*) AS records, count(*) FILTER (beyond_mean) AS anomalies, max(distance) AS max_distance
FROM scored_live
GROUP BY ALL
