SELECT feature, (place - 1)::INTEGER AS feature_index, min(value) AS min_value, max(value) AS max_value,
    avg(value) AS mean_value, CASE WHEN stddev_pop(value) < 1e-9 THEN 0 ELSE stddev_pop(value) END AS stddev_value,
    sum(gap ^ 2) / nullif(sum(sum(gap ^ 2)) OVER (), 0) AS distance_share
FROM (
    SELECT feature, place, features[place] AS value, features[place] - center[place] AS gap
    FROM (scored_history JOIN centers USING (cluster_id)), feature_names
)
GROUP BY feature, place
