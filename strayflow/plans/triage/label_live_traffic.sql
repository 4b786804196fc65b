SELECT message_id, cluster_id, predicted_label, coalesce(total, 0)::BIGINT AS support, size / total AS confidence
FROM scored_messages LEFT JOIN (
    SELECT cluster_id, label AS predicted_label, count(*) AS size, sum(count(*)) OVER (PARTITION BY cluster_id) AS total
    FROM scored_history WHERE label IS NOT NULL
    GROUP BY cluster_id, label
    QUALIFY row_number() OVER (PARTITION BY cluster_id ORDER BY count(*) DESC, label) = 1
) USING (cluster_id)
