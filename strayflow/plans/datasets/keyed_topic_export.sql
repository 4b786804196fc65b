SELECT 'traffic_data' AS topic, file_name AS producer_key, line || chr(10) AS payload
FROM record_lines
WHERE line IS NOT NULL
