SELECT message_id, first_version,
    CASE WHEN first.distance > first.mean_distance THEN 'anomalous'
        WHEN first_version IS NOT NULL THEN 'normal' END AS first_verdict,
    newest_version AS model_version,
    CASE WHEN newest.distance > newest.mean_distance THEN 'anomalous'
        WHEN newest_version IS NOT NULL THEN 'normal' END AS verdict
FROM (
    SELECT DISTINCT message_id, features,
        (SELECT max(model_version) FROM model_versions WHERE committed_at <= received_at) AS first_version,
        (SELECT max(model_version) FROM model_versions WHERE committed_at IS NOT NULL) AS newest_version
    FROM live
) AS messages
LEFT JOIN release_scores AS first ON first.features = messages.features AND first.model_version = first_version
LEFT JOIN release_scores AS newest ON newest.features = messages.features AND newest.model_version = newest_version
