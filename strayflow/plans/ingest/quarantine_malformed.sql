SELECT source, source_id, raw_text, field_count::INTEGER AS field_count, reason,
    CASE reason
        WHEN 'empty_field' THEN list_position(fields, '') - 1
        WHEN 'bad_number' THEN list_min([place FOR place IN [0] || range(4, 41) IF numbers[place + 1] IS NULL])
    END::INTEGER AS field_index
FROM (
    SELECT 'stream' AS source, message_id AS source_id, payload AS text FROM traffic_messages
    UNION
    SELECT 'file', line_id, line FROM record_lines
) JOIN record_texts ON text IS NOT DISTINCT FROM raw_text
WHERE reason IS NOT NULL
