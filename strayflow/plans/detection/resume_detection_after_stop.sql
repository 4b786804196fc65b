SELECT protocol_type, service, CASE WHEN beyond_mean THEN 'anomalous' ELSE 'normal' END AS verdict,
    count(*) AS published, count(*) AS archived
FROM scored_live
GROUP BY ALL
