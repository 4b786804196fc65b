WITH RECURSIVE
model AS (
    SELECT 0 AS step, cluster_id, center FROM centers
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
        SELECT step + 1, cluster_id, coalesce([total / m FOR total IN sums], center)
        FROM model LEFT JOIN totals USING (cluster_id) WHERE step < (SELECT max(batch_no) FROM vectors)
    )
),
fitted AS (SELECT cluster_id, center FROM model QUALIFY step = max(step) OVER ()),
limits AS (
    SELECT cluster_id, avg(distance) AS mean
    FROM (
        SELECT * FROM vectors,
            LATERAL (SELECT unnest(min({distance: list_distance(features, center), cluster_id: cluster_id})) FROM fitted)
        WHERE batch_no = (SELECT max(batch_no) FROM vectors)
    )
    GROUP BY cluster_id
),
judged AS (SELECT * FROM live,
    LATERAL (SELECT unnest(min({distance: list_distance(features, center), cluster_id: cluster_id})) FROM fitted))
SELECT cluster_id, center, CASE WHEN mean < 1e-5 THEN 0 ELSE mean END AS threshold,
    count(distance) AS records, count(*) FILTER (distance > mean + 1e-5) AS anomalies
FROM fitted LEFT JOIN limits USING (cluster_id) LEFT JOIN judged USING (cluster_id)
GROUP BY cluster_id, center, mean
