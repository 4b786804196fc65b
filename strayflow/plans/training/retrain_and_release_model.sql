WITH RECURSIVE
incumbent AS (
    SELECT * FROM released_centers
    WHERE model_version = (SELECT max(model_version) FROM model_versions WHERE committed_at IS NOT NULL)
),
normal AS MATERIALIZED (SELECT features FROM history WHERE label = 'normal.'),
refit AS (
    SELECT 0 AS step, cluster_id, center FROM incumbent
    UNION ALL (
        WITH
        assigned AS (
            SELECT * FROM normal,
                LATERAL (SELECT unnest(min({distance: list_distance(features, center), cluster_id: cluster_id})) FROM refit)
        ),
        means AS (
            SELECT cluster_id, list(mean ORDER BY place) AS moved
            FROM (SELECT cluster_id, place, avg(features[place]) AS mean FROM assigned, range(1, 39) p(place) GROUP BY ALL)
            GROUP BY cluster_id
        )
        SELECT step + 1, cluster_id, coalesce(moved, center) FROM refit LEFT JOIN means USING (cluster_id) WHERE step < 5
    )
),
fitted AS (SELECT cluster_id, center FROM refit WHERE step = 5),
measured AS (SELECT * FROM normal,
    LATERAL (SELECT unnest(min({distance: list_distance(features, center), cluster_id: cluster_id})) FROM fitted)),
contenders AS MATERIALIZED (
    SELECT 'incumbent' AS model, cluster_id, center, mean_distance + 2 * stddev_distance AS threshold FROM incumbent
    UNION ALL
    SELECT 'candidate', cluster_id, center, avg(distance) + 2 * stddev_pop(distance)
    FROM fitted LEFT JOIN measured USING (cluster_id) GROUP BY cluster_id, center
),
tried AS (
    SELECT model, label, unnest(min({distance: list_distance(features, center), cluster_id: cluster_id}))
    FROM captured, contenders WHERE label IS NOT NULL GROUP BY model, line_id, label
),
outcomes AS MATERIALIZED (
    SELECT model, cluster_id, center, CASE WHEN threshold < 1e-5 THEN 0 ELSE threshold END AS threshold,
        count(label) AS records,
        count(*) FILTER (label = 'normal.' AND distance > threshold + 1e-5) AS false_alarms,
        count(*) FILTER (label <> 'normal.' AND NOT coalesce(distance > threshold + 1e-5, false)) AS missed
    FROM contenders LEFT JOIN tried USING (model, cluster_id)
    GROUP BY model, cluster_id, center, threshold
)
SELECT *, (model = 'candidate') = (
    SELECT sum((false_alarms + missed) * CASE model WHEN 'candidate' THEN 1 ELSE -1 END) < 0 FROM outcomes
) AS deployed
FROM outcomes
