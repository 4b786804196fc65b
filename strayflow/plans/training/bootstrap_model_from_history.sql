WITH RECURSIVE
model AS (
    SELECT 0 AS step, cluster_id, center FROM centers
    UNION ALL (
        WITH
        assigned AS (
            SELECT * FROM history,
                LATERAL (SELECT unnest(min({distance: list_distance(features, center), cluster_id: cluster_id})) FROM model)
        ),
        totals AS (
            SELECT cluster_id, max(m) AS m, list(total ORDER BY place) AS sums
            FROM (
                SELECT cluster_id, place, count(*) AS m, sum(features[place]) AS total
                FROM assigned, range(1, 39) p(place) GROUP BY ALL
            )
            GROUP BY cluster_id
        )
        SELECT step + 1, cluster_id, coalesce([total / m FOR total IN sums], center)
        FROM model LEFT JOIN totals USING (cluster_id) WHERE step < 5
    )
),
fitted AS (SELECT cluster_id, center FROM model WHERE step = 5),
measured AS (SELECT * FROM history,
    LATERAL (SELECT unnest(min({distance: list_distance(features, center), cluster_id: cluster_id})) FROM fitted))
SELECT cluster_id, center, count(distance)::DOUBLE AS weight,
    CASE WHEN avg(distance) < 1e-5 THEN 0 ELSE avg(distance) END AS mean_distance,
    CASE WHEN stddev_pop(distance) < 1e-5 THEN 0 ELSE stddev_pop(distance) END AS stddev_distance
FROM fitted LEFT JOIN measured USING (cluster_id)
GROUP BY cluster_id, center
