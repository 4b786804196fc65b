WITH RECURSIVE
remaining AS (
    SELECT 0 AS step, cluster_id, distance FROM scored_history
    UNION ALL (
        SELECT step + 1, cluster_id, distance FROM remaining WHERE step < 5
        WINDOW cluster AS (PARTITION BY cluster_id)
        QUALIFY distance <= avg(distance) OVER cluster + 3 * stddev_pop(distance) OVER cluster + 1e-5
    )
),
steps AS (
    SELECT cluster_id, step, count(*) AS size, avg(distance) AS mean, stddev_pop(distance) AS stddev
    FROM remaining GROUP BY cluster_id, step
)
SELECT cluster_id, max(size) OVER cluster AS records, size AS kept,
    CASE WHEN mean < 1e-5 THEN 0 ELSE mean END AS mean_distance,
    CASE WHEN stddev < 1e-5 THEN 0 ELSE stddev END AS stddev_distance,
    CASE WHEN mean + 3 * stddev < 1e-5 THEN 0 ELSE mean + 3 * stddev END AS threshold,
    (count(DISTINCT size) OVER cluster - 1)::INTEGER AS active_rounds
FROM steps
WINDOW cluster AS (PARTITION BY cluster_id)
QUALIFY step = 5
