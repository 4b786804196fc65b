SELECT label, count(*) AS records, count(*) FILTER (beyond_mean) AS anomalies,
    count(*) FILTER (mean_distance IS NULL) AS unjudged, anomalies / count(*) AS anomaly_rate
FROM scored_captured
GROUP BY label
