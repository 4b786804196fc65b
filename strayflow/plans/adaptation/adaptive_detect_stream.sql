WITH RECURSIVE
batches AS (SELECT *, dense_rank() OVER (ORDER BY hour_start) AS batch_no FROM live),
model AS (
    SELECT 0 AS step, cluster_id, 0::BIGINT AS records, center, weight FROM centers
    UNION ALL (
        WITH
        assigned AS (
            SELECT * FROM batches,
                LATERAL (SELECT unnest(min({distance: list_distance(features, center), cluster_id: cluster_id})) FROM model)
            WHERE batch_no = (SELECT max(step) + 1 FROM model)
        ),
        totals AS (
            SELECT cluster_id, max(m) AS m, list(total ORDER BY place) AS sums
            FROM (
                SELECT cluster_id, place, count(*) AS m, sum(features[place]) AS total
                FROM assigned, range(1, 39) p(place) GROUP BY ALL
            )
            GROUP BY cluster_id
        )
        SELECT step + 1, cluster_id, coalesce(m, 0),
            CASE WHEN m IS NULL THEN center
                ELSE [(weight * center[i] + sums[i]) / (weight + m) FOR i IN range(1, 39)] END,
            weight + coalesce(m, 0)
        FROM model LEFT JOIN totals USING (cluster_id) WHERE step < (SELECT max(batch_no) FROM batches)
    )
),
scored AS (
    SELECT row_no, message_id, hour_start, batch_no,
        unnest(min({distance: list_distance(features, center), cluster_id: cluster_id}))
    FROM batches JOIN model ON step = batch_no - 1
    GROUP BY row_no, message_id, hour_start, batch_no
),
pools AS (
    SELECT 0 AS joined_after, cluster_id, distance FROM scored_history
    UNION ALL
    SELECT batch_no, cluster_id, distance FROM scored
),
limits AS (
    SELECT batch_no, cluster_id, avg(distance) + 2 * stddev_pop(distance) AS upper
    FROM (SELECT DISTINCT batch_no FROM batches) JOIN pools ON joined_after < batch_no
    GROUP BY batch_no, cluster_id
)
SELECT message_id, hour_start AS batch_start, cluster_id,
    CASE WHEN distance < 1e-5 THEN 0 ELSE distance END AS distance,
    CASE WHEN upper < 1e-5 THEN 0 ELSE upper END AS threshold,
    CASE WHEN distance > upper + 1e-5 THEN 'anomalous' ELSE 'normal' END AS verdict
FROM scored LEFT JOIN limits USING (batch_no, cluster_id)
