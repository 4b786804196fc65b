SELECT producer_key, channel, min(received_at) AS first_at, max(received_at) AS last_at,
    count(*) AS anomalies, max(distance) AS max_distance
FROM (
    SELECT *, count(*) FILTER (gap > 300e6) OVER (PARTITION BY producer_key, channel ORDER BY received_at) AS burst_no
    FROM (
        SELECT *, epoch_us(received_at)
            - lag(epoch_us(received_at)) OVER (PARTITION BY producer_key, channel ORDER BY received_at) AS gap
        FROM scored_messages WHERE beyond_two_stddevs
    )
)
GROUP BY producer_key, channel, burst_no
