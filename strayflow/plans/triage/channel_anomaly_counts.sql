SELECT channel, count(*) AS records, count(*) FILTER (distance > upper + 1e-5) AS anomalies,
    count(*) FILTER (upper IS NULL) AS unjudged
FROM scored_live LEFT JOIN (
    SELECT cluster_id, avg(distance) + 2 * stddev_pop(distance) AS upper FROM scored_history GROUP BY cluster_id
) USING (cluster_id)
GROUP BY channel
