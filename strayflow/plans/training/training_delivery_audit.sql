WITH assigned AS (
    SELECT * FROM vectors,
        LATERAL (SELECT unnest(min({distance: list_distance(features, center), cluster_id: cluster_id})) FROM centers)
)
SELECT delivery_no, count(features) AS vectors, any_value(rejected) AS rejected,
    count(*) FILTER (distance > mean_distance + 2 * stddev_distance) AS anomalies,
    avg(distance) AS mean_distance, count(DISTINCT cluster_id) AS used_clusters,
    (
        SELECT coalesce(sum(weight), 0) FROM centers
        WHERE cluster_id NOT IN (SELECT cluster_id FROM assigned WHERE delivery_no = delivered.delivery_no)
    ) / (SELECT nullif(sum(weight), 0) FROM centers) AS uncovered_weight
FROM (SELECT delivery_no, count(*) - count(features) AS rejected FROM vector_lines GROUP BY delivery_no) AS delivered
    LEFT JOIN assigned USING (delivery_no) LEFT JOIN stats USING (cluster_id)
GROUP BY delivery_no
