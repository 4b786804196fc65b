SELECT record_id, cluster_id, distance FROM scored_history
