WITH
dated AS (
    SELECT *, to_timestamp(floor(epoch_us(captured_at) / 86400e6) * 86400) AS day_start
    FROM scored_history WHERE captured_at IS NOT NULL
),
limits AS (
    SELECT days.day_start, cluster_id, avg(distance) + 2 * stddev_pop(distance) + 1e-5 AS upper
    FROM (SELECT DISTINCT day_start FROM dated) AS days JOIN dated ON dated.day_start < days.day_start
    GROUP BY ALL
)
SELECT day_start, count(*) AS records, count(*) FILTER (upper IS NULL) AS unjudged,
    count(*) FILTER (distance > upper) AS anomalies, count(*) FILTER (attack) AS attacks,
    count(*) FILTER (distance > upper AND attack) AS caught,
    count(*) FILTER (distance > upper AND NOT attack) AS false_alarms
FROM dated LEFT JOIN limits USING (day_start, cluster_id)
GROUP BY day_start
