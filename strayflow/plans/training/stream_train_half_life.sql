WITH RECURSIVE
model AS (
    SELECT 0 AS step, cluster_id, center, weight, 0::BIGINT AS taken FROM centers
    UNION ALL (
        WITH
        assigned AS (
            SELECT * FROM vectors,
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
        SELECT step + 1, cluster_id,
            CASE WHEN m IS NULL THEN center
                ELSE [(weight * center[i] + sums[i]) / (weight + m) FOR i IN range(1, 39)] END,
            weight + coalesce(m, 0), taken + coalesce(m, 0)
        FROM (SELECT * REPLACE (weight * 0.5 ^ ((SELECT count(*) FROM assigned) / 100000) AS weight) FROM model)
        LEFT JOIN totals USING (cluster_id)
        WHERE step < (SELECT max(batch_no) FROM vectors)
    )
)
SELECT cluster_id, center, weight, taken AS vectors FROM model QUALIFY step = max(step) OVER ()
