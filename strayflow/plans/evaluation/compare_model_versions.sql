SELECT model_version, multiplier, count(*) AS records, count(*) FILTER (mean_distance IS NULL) AS unjudged,
    count(*) FILTER (flagged) AS anomalies, avg(distance) AS avg_distance,
    sum((flagged > flagged_before)::INTEGER)::BIGINT AS raised, sum((flagged < flagged_before)::INTEGER)::BIGINT AS cleared
FROM (
    SELECT *, coalesce(distance > mean_distance + multiplier * stddev_distance, false) AS flagged,
        lag(flagged) OVER (PARTITION BY message_id, multiplier ORDER BY model_version) AS flagged_before
    FROM ((SELECT DISTINCT message_id, features FROM live) JOIN release_scores USING (features)),
        unnest([0, 2]) m(multiplier)
)
GROUP BY model_version, multiplier
