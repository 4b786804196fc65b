SELECT hour_start, feature, records, live_mean, history_mean,
    CASE WHEN spread >= 1e-5 THEN (live_mean - history_mean) / spread END AS shift
FROM (
    SELECT hour_start, feature, count(*) AS records, avg(features[place]) AS live_mean
    FROM (SELECT DISTINCT ON (message_id) * FROM live), feature_names GROUP BY hour_start, feature
) LEFT JOIN (
    SELECT feature, avg(features[place]) AS history_mean, stddev_pop(features[place]) AS spread
    FROM history, feature_names GROUP BY feature
) USING (feature)
