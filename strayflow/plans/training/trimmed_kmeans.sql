WITH RECURSIVE
model AS (
    SELECT 0 AS step, cluster_id, center, 0::BIGINT AS kept, 0::BIGINT AS trimmed FROM centers
    UNION ALL (
        WITH
        assigned AS (
            SELECT * FROM history,
                LATERAL (SELECT unnest(min({distance: list_distance(features, center), cluster_id: cluster_id})) FROM model)
        ),
        inliers AS (
            SELECT * FROM assigned WINDOW cluster AS (PARTITION BY cluster_id)
            QUALIFY distance <= avg(distance) OVER cluster + 3 * stddev_pop(distance) OVER cluster + 1e-5
        ),
        sizes AS (SELECT cluster_id, count(*) AS size FROM assigned GROUP BY cluster_id),
        totals AS (
            SELECT cluster_id, max(m) AS m, list(total ORDER BY place) AS sums
            FROM (
                SELECT cluster_id, place, count(*) AS m, sum(features[place]) AS total
                FROM inliers, range(1, 39) p(place) GROUP BY ALL
            )
            GROUP BY cluster_id
        )
        SELECT step + 1, cluster_id, coalesce([total / m FOR total IN sums], center), coalesce(m, 0), coalesce(size - m, 0)
        FROM model LEFT JOIN totals USING (cluster_id) LEFT JOIN sizes USING (cluster_id) WHERE step < 3
    )
)
SELECT cluster_id, center, kept, trimmed FROM model WHERE step = 3
