WITH
batches AS (SELECT *, dense_rank() OVER (ORDER BY hour_start) AS batch_no FROM scored_live),
faded AS (
    SELECT after.batch_no, after.hour_start, cluster_id, distance, 0.5 ^ (after.batch_no - seen.batch_no) AS weight
    FROM (SELECT DISTINCT batch_no, hour_start FROM batches) AS after
    JOIN batches AS seen ON seen.batch_no <= after.batch_no
),
states AS (
    SELECT batch_no, hour_start, cluster_id, sum(weight) AS n, any_value(mean) AS mean,
        sqrt(sum(weight * (distance - mean) ^ 2) / sum(weight)) AS stddev
    FROM (
        SELECT *, sum(weight * distance) OVER pool / sum(weight) OVER pool AS mean
        FROM faded WINDOW pool AS (PARTITION BY batch_no, cluster_id)
    )
    GROUP BY batch_no, hour_start, cluster_id
),
counts AS (
    SELECT batches.batch_no, batches.cluster_id, count(*) AS records,
        count(*) FILTER (distance > mean + 2 * stddev + 1e-5) AS anomalies
    FROM batches LEFT JOIN states ON states.cluster_id = batches.cluster_id AND states.batch_no = batches.batch_no - 1
    GROUP BY ALL
)
SELECT hour_start AS batch_start, cluster_id, coalesce(records, 0) AS records, n,
    CASE WHEN mean < 1e-5 THEN 0 ELSE mean END AS mean_distance,
    CASE WHEN stddev < 1e-5 THEN 0 ELSE stddev END AS stddev_distance,
    CASE WHEN mean + 2 * stddev < 1e-5 THEN 0 ELSE mean + 2 * stddev END AS threshold,
    coalesce(anomalies, 0) AS anomalies
FROM states LEFT JOIN counts USING (batch_no, cluster_id)
