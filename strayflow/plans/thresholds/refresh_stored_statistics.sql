SELECT cluster_id, coalesce(size, 0) AS records,
    CASE WHEN size IS NULL THEN mean_distance WHEN mean < 1e-5 THEN 0 ELSE mean END AS mean_distance,
    CASE WHEN size IS NULL THEN stddev_distance WHEN stddev < 1e-5 THEN 0 ELSE stddev END AS stddev_distance,
    CASE WHEN size IS NULL THEN 'kept' WHEN line_count IS NULL THEN 'inserted' ELSE 'updated' END AS action
FROM (
    SELECT cluster_id, count(*) AS size, avg(distance) AS mean, stddev_pop(distance) AS stddev
    FROM scored_messages GROUP BY cluster_id
) FULL JOIN stats USING (cluster_id)
