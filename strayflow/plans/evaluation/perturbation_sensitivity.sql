WITH
copies AS (
    SELECT direction, record_id, list(
        CASE
            WHEN feature LIKE '%rate' THEN least(1, greatest(0, features[place] + 0.01::DOUBLE * direction))
            WHEN feature IN ('land', 'logged_in', 'is_host_login', 'is_guest_login') THEN features[place]
            ELSE greatest(0, features[place] + floor(direction * features[place] / 10))
        END ORDER BY place
    ) AS features
    FROM history, feature_names, unnest([-1, 1]) d(direction)
    GROUP BY direction, record_id
),
judged AS (
    SELECT direction, record_id, cluster_id AS new_cluster, coalesce(distance > mean_distance, false) AS flagged
    FROM (
        SELECT * FROM copies,
            LATERAL (SELECT unnest(min({distance: list_distance(features, center), cluster_id: cluster_id})) FROM centers)
    ) LEFT JOIN stats USING (cluster_id)
)
SELECT direction, cluster_id, count(*) AS records, count(*) FILTER (new_cluster <> cluster_id) AS moved,
    count(*) FILTER (flagged AND (distance > mean_distance) IS NOT TRUE) AS raised,
    count(*) FILTER (NOT flagged AND distance > mean_distance) AS cleared
FROM scored_history JOIN judged USING (record_id)
GROUP BY direction, cluster_id
