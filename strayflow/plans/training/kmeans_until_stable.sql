WITH RECURSIVE
model AS (
    SELECT 1 AS step, cluster_id, center FROM centers
    UNION ALL (
        WITH
        assigned AS (
            SELECT * FROM vectors,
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
        FROM model LEFT JOIN totals USING (cluster_id) WHERE step < 20
    )
),
assignments AS (
    SELECT step, line_id, unnest(min({distance: list_distance(features, center), cluster_id: cluster_id}))
    FROM vectors, model GROUP BY step, line_id
),
log AS (
    SELECT step AS round_no, sum(distance ^ 2) AS cost, count(DISTINCT cluster_id) AS used_clusters,
        sum((cluster_id <> earlier)::INTEGER)::BIGINT AS moved
    FROM (SELECT *, lag(cluster_id) OVER (PARTITION BY line_id ORDER BY step) AS earlier FROM assignments)
    GROUP BY step
),
settled AS (SELECT round_no FROM log QUALIFY cost >= 0.99 * lag(cost) OVER (ORDER BY round_no))
SELECT * FROM log WHERE round_no <= (SELECT coalesce(min(round_no), 20) FROM settled)
