SELECT producer_key, count(*) AS messages, sum(copies - 1)::BIGINT AS redeliveries,
    count(*) FILTER (raw_text IS NULL) AS malformed,
    count(*) FILTER (epoch_us(received_at) - epoch_us(sent_at) > 60e6) AS late,
    count(*) FILTER (sent_at IS NULL) AS undated, max(gap) AS longest_gap_us
FROM (
    SELECT *, epoch_us(received_at)
        - lag(epoch_us(received_at)) OVER (PARTITION BY producer_key ORDER BY received_at) AS gap
    FROM (SELECT *, count(*) AS copies FROM traffic_messages GROUP BY ALL) LEFT JOIN records ON payload = raw_text
)
GROUP BY producer_key
