WITH RECURSIVE
batches AS (SELECT *, dense_rank() OVER (ORDER BY hour_start) AS batch_no FROM live),
model AS (
    SELECT 0 AS step, cluster_id, center, weight, 0::BIGINT AS accepted, 0::BIGINT AS seen FROM centers
    UNION ALL (
        WITH
        assigned AS (
            SELECT * FROM batches,
                LATERAL (SELECT unnest(min({distance: list_distance(features, center), cluster_id: cluster_id})) FROM model)
            WHERE batch_no = (SELECT max(step) + 1 FROM model)
        ),
        harmless AS (
            SELECT * FROM assigned LEFT JOIN stats USING (cluster_id)
            WHERE (distance > mean_distance + 2 * stddev_distance) IS NOT TRUE
        ),
        sizes AS (SELECT cluster_id, count(*) AS size FROM assigned GROUP BY cluster_id),
        totals AS (
            SELECT cluster_id, max(m) AS m, list(total ORDER BY place) AS sums
            FROM (
                SELECT cluster_id, place, count(*) AS m, sum(features[place]) AS total
                FROM harmless, range(1, 39) p(place) GROUP BY ALL
            )
            GROUP BY cluster_id
        )
        SELECT step + 1, cluster_id,
            CASE WHEN m IS NULL THEN center
                ELSE [(weight * center[i] + sums[i]) / (weight + m) FOR i IN range(1, 39)] END,
            weight + coalesce(m, 0), accepted + coalesce(m, 0), seen + coalesce(size, 0)
        FROM model LEFT JOIN totals USING (cluster_id) LEFT JOIN sizes USING (cluster_id)
        WHERE step < (SELECT max(batch_no) FROM batches)
    )
)
SELECT cluster_id, center, weight, accepted, seen - accepted AS withheld FROM model QUALIFY step = max(step) OVER ()
