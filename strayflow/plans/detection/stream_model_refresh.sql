SELECT message_id, model_version, cluster_id, distance, mean_distance AS threshold,
    CASE WHEN distance > mean_distance THEN 'anomalous' ELSE 'normal' END AS verdict
FROM (
    SELECT *, (SELECT max(model_version) FROM model_versions WHERE committed_at <= received_at) AS model_version
    FROM live
) LEFT JOIN release_scores USING (features, model_version)
