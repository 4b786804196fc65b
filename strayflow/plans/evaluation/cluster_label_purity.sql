SELECT cluster_id, count(*) AS records, count(DISTINCT label) AS label_count,
    arg_min(label, (-label_records, label)) AS top_label, max(label_records) / count(*) AS purity,
    entropy(label) AS entropy
FROM (SELECT *, count(*) OVER (PARTITION BY cluster_id, label) AS label_records FROM scored_history WHERE label IS NOT NULL)
GROUP BY cluster_id
