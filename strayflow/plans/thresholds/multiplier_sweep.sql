SELECT multiplier,
    count(*) FILTER (attack AND flagged) AS caught,
    count(*) FILTER (attack AND NOT flagged) AS missed,
    count(*) FILTER (NOT attack AND flagged) AS false_alarms,
    count(*) FILTER (NOT attack AND NOT flagged) AS passed,
    caught / nullif(caught + false_alarms, 0) AS alert_precision,
    caught / nullif(caught + missed, 0) AS recall
FROM (
    SELECT multiplier, attack, coalesce(distance > mean_distance + multiplier * stddev_distance, false) AS flagged
    FROM unnest([0, 0.5, 1, 2, 3, 4, 6]::DOUBLE[]) m(multiplier) LEFT JOIN scored_history ON true
)
GROUP BY multiplier
