SELECT delivery_no, file_name, count(*) AS line_count,
    count(features) FILTER (NOT sparse) AS dense_count,
    count(features) FILTER (sparse) AS sparse_count,
    count(*) - count(features) AS rejected_count
FROM vector_lines
GROUP BY delivery_no, file_name
