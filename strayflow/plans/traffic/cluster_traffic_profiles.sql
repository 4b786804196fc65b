SELECT cluster_id, count(*) AS records, count(DISTINCT producer_key) AS producers, count(DISTINCT channel) AS channels,
    arg_min(channel, (-channel_records, channel)) AS top_channel, max(channel_records) AS top_channel_records,
    sum(features[2]) AS src_bytes, sum(features[3]) AS dst_bytes
FROM (SELECT *, count(*) OVER (PARTITION BY cluster_id, channel) AS channel_records FROM scored_messages)
GROUP BY cluster_id
