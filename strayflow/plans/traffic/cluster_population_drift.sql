SELECT hour_start, cluster_id, coalesce(size, 0) AS records, coalesce(size, 0) / total AS live_share,
    coalesce(in_history, 0) / nullif(history_total, 0) AS history_share,
    sum(abs(live_share - history_share)) OVER (PARTITION BY hour_start) / 2 AS hour_drift
FROM (
    SELECT hour_start, total, cluster_id, (SELECT count(*) FROM history) AS history_total
    FROM (SELECT hour_start, count(*) AS total FROM scored_messages GROUP BY hour_start), centers
)
LEFT JOIN (SELECT hour_start, cluster_id, count(*) AS size FROM scored_messages GROUP BY ALL) USING (hour_start, cluster_id)
LEFT JOIN (SELECT cluster_id, count(*) AS in_history FROM scored_history GROUP BY cluster_id) USING (cluster_id)
