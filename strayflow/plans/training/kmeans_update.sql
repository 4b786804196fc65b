WITH
assigned AS (
    SELECT features, (SELECT arg_min(cluster_id, (list_distance(features, center), cluster_id)) FROM centers) AS cluster_id
    FROM vectors
),
totals AS (
    SELECT cluster_id, max(m) AS m, list(total ORDER BY place) AS sums
    FROM (
        SELECT cluster_id, place, count(*) AS m, sum(features[place]) AS total
        FROM assigned, range(1, 39) p(place) GROUP BY ALL
    )
    GROUP BY cluster_id
),
updated AS (
    SELECT decay, cluster_id, coalesce(m, 0) AS vectors, decay * weight + coalesce(m, 0) AS new_weight,
        CASE WHEN m IS NULL THEN center
            ELSE [(decay * weight * center[i] + sums[i]) / (decay * weight + m) FOR i IN range(1, 39)] END AS new_center
    FROM (centers LEFT JOIN totals USING (cluster_id)), unnest([0, 0.5]::DOUBLE[]) d(decay)
),
splits AS (
    SELECT decay, (min(new_weight) + max(new_weight)) / 2 AS shared_weight,
        arg_min(cluster_id, (-new_weight, cluster_id)) AS donor,
        arg_min(new_center, (-new_weight, cluster_id)) AS donor_center,
        arg_min(cluster_id, (new_weight, cluster_id)) AS revived
    FROM updated GROUP BY decay HAVING min(new_weight) < 1e-8 * max(new_weight)
)
SELECT decay, cluster_id, vectors,
    CASE cluster_id
        WHEN donor THEN [x + 1e-14 * greatest(abs(x), 1) FOR x IN donor_center]
        WHEN revived THEN [x - 1e-14 * greatest(abs(x), 1) FOR x IN donor_center]
        ELSE new_center
    END AS center,
    CASE WHEN cluster_id IN (donor, revived) THEN shared_weight ELSE new_weight END AS weight,
    CASE cluster_id WHEN donor THEN 'donor' WHEN revived THEN 'revived' END AS split_role
FROM updated LEFT JOIN splits USING (decay)
