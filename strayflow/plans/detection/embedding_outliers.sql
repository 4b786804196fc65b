WITH RECURSIVE
points AS MATERIALIZED (
    SELECT vec_id, embedding::DOUBLE[] AS features FROM embeddings
    WHERE len(embedding) = 64 AND len([x FOR x IN embedding IF isfinite(x)]) = 64
),
model AS (
    SELECT 0 AS step, row_number() OVER (ORDER BY vec_id) - 1 AS cluster_id, features AS center
    FROM points QUALIFY cluster_id < 8
    UNION ALL (
        WITH
        assigned AS (
            SELECT * FROM points,
                LATERAL (SELECT unnest(min({distance: list_distance(features, center), cluster_id: cluster_id})) FROM model)
        ),
        totals AS (
            SELECT cluster_id, max(m) AS m, list(total ORDER BY place) AS sums
            FROM (
                SELECT cluster_id, place, count(*) AS m, sum(features[place]) AS total
                FROM assigned, range(1, 65) p(place) GROUP BY ALL
            )
            GROUP BY cluster_id
        )
        SELECT step + 1, cluster_id, coalesce([total / m FOR total IN sums], center)
        FROM model LEFT JOIN totals USING (cluster_id) WHERE step < 3
    )
),
fitted AS (SELECT cluster_id, center FROM model WHERE step = 3),
judged AS (
    SELECT *, avg(distance) OVER cluster + 2 * stddev_pop(distance) OVER cluster AS upper
    FROM (SELECT * FROM points,
        LATERAL (SELECT unnest(min({distance: list_distance(features, center), cluster_id: cluster_id})) FROM fitted))
    WINDOW cluster AS (PARTITION BY cluster_id)
)
SELECT vec_id, cluster_id,
    CASE WHEN distance < 1e-5 THEN 0 ELSE distance END AS distance,
    CASE WHEN upper < 1e-5 THEN 0 ELSE upper END AS threshold,
    CASE WHEN distance > upper + 1e-5 THEN 'anomalous' ELSE 'normal' END AS verdict
FROM judged
