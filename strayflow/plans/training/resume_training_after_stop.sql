WITH RECURSIVE
newest AS (SELECT * FROM model_versions WHERE committed_at IS NOT NULL QUALIFY model_version = max(model_version) OVER ()),
missing AS (
    SELECT delivery_no, features, dense_rank() OVER (ORDER BY delivery_no) AS batch_no
    FROM vectors WHERE delivery_no > (SELECT last_delivery_no FROM newest)
),
model AS (
    SELECT 0 AS step, cluster_id, model_version AS resumed_from, center, weight
    FROM released_centers SEMI JOIN newest USING (model_version)
    UNION ALL (
        WITH
        assigned AS (
            SELECT * FROM missing,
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
        SELECT step + 1, cluster_id, resumed_from, coalesce([total / m FOR total IN sums], center), coalesce(m, 0)
        FROM model LEFT JOIN totals USING (cluster_id) WHERE step < (SELECT max(batch_no) FROM missing)
    )
)
SELECT delivery_no, cluster_id, resumed_from, center, weight
FROM model JOIN (SELECT DISTINCT batch_no, delivery_no FROM missing) ON step = batch_no
