SELECT model_version, cluster_id, next_version, count(*) AS records, arg_min(next_id, (-moved, next_id)) AS successor_id,
    max(moved) / count(*) AS kept_share, count(DISTINCT next_id) AS successors
FROM (
    SELECT *, count(*) OVER (PARTITION BY model_version, cluster_id, next_id) AS moved
    FROM (
        SELECT model_version, cluster_id,
            lead(model_version) OVER releases AS next_version, lead(cluster_id) OVER releases AS next_id
        FROM (SELECT DISTINCT message_id, features FROM live) JOIN release_scores USING (features)
        WINDOW releases AS (PARTITION BY message_id ORDER BY model_version)
    )
    WHERE next_version IS NOT NULL
)
GROUP BY model_version, cluster_id, next_version
