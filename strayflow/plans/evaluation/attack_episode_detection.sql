WITH
attacks AS (
    SELECT label, protocol_type, service, captured_at, distance > mean_distance + 2 * stddev_distance AS flagged,
        count(*) OVER (PARTITION BY label, protocol_type, service, floor(epoch_us(captured_at) / 600e6)) AS in_slot,
        count(*) OVER (PARTITION BY label, protocol_type, service) / (
            SELECT (max(epoch_us(captured_at)) - min(epoch_us(captured_at))) // 600000000 + 1 FROM connection_history
        ) AS background
    FROM scored_history WHERE attack AND captured_at IS NOT NULL
),
surging AS (
    SELECT *, epoch_us(captured_at) - lag(epoch_us(captured_at)) OVER in_order AS gap
    FROM attacks WHERE in_slot > background + 4 * sqrt(background)
    WINDOW in_order AS (PARTITION BY label, protocol_type, service ORDER BY captured_at)
)
SELECT label, protocol_type, service, min(captured_at) AS first_at, max(captured_at) AS last_at, count(*) AS records,
    count(*) FILTER (flagged) AS caught,
    epoch_us(min(captured_at) FILTER (flagged)) - epoch_us(min(captured_at)) AS delay_us
FROM (
    SELECT *, count(*) FILTER (gap > 600e6) OVER (PARTITION BY label, protocol_type, service ORDER BY captured_at) AS episode
    FROM surging
)
GROUP BY label, protocol_type, service, episode
