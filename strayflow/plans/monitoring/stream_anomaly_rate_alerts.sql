SELECT to_timestamp((floor(epoch_us(received_at) / 300e6) - slots_back) * 300) AS window_start, channel,
    count(*) AS records, count(*) FILTER (beyond_two_stddevs) AS anomalies
FROM scored_live, range(3) s(slots_back)
GROUP BY window_start, channel
HAVING anomalies >= 2 AND 4 * anomalies >= count(*)
