SELECT cluster_id,
    CASE WHEN weight IS NULL THEN 'orphan' WHEN size IS NULL THEN 'idle'
        WHEN mean_distance IS NULL THEN 'unjudged' ELSE 'judged' END AS status,
    coalesce(size, 0) AS records, mean_distance AS stored_mean, live_mean, coalesce(flagged, 0) AS anomalies
FROM centers FULL JOIN stats USING (cluster_id)
LEFT JOIN (
    SELECT cluster_id, count(*) AS size, avg(distance) AS live_mean, count(*) FILTER (beyond_mean) AS flagged
    FROM scored_live GROUP BY cluster_id
) USING (cluster_id)
