WITH ranked AS (
    SELECT closest[1].cluster_id AS cluster_id, closest[2].cluster_id AS runner_up,
        coalesce((closest[2].distance - closest[1].distance) / nullif(closest[2].distance, 0), 0) AS margin
    FROM (
        SELECT min({distance: list_distance(features, center), cluster_id: cluster_id}, 2) AS closest
        FROM history, centers GROUP BY record_id
    )
    WHERE len(closest) = 2
)
SELECT cluster_id, count(*) AS records, avg(margin) AS mean_margin, count(*) FILTER (margin < 0.05) AS borderline,
    arg_min(runner_up, (-pair_records, runner_up)) AS neighbor_id, max(pair_records) AS neighbor_records
FROM (SELECT *, count(*) OVER (PARTITION BY cluster_id, runner_up) AS pair_records FROM ranked)
GROUP BY cluster_id
