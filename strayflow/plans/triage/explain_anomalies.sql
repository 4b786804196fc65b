SELECT message_id,
    row_number() OVER (PARTITION BY message_id ORDER BY abs(features[place] - center[place]) DESC, place)::INTEGER AS rank_no,
    feature, features[place] AS observed, center[place] AS expected,
    (observed - expected) ^ 2 / nullif(distance ^ 2, 0) AS distance_share
FROM (scored_messages JOIN centers USING (cluster_id)), feature_names
WHERE beyond_two_stddevs
QUALIFY rank_no <= 3
